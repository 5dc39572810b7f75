from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.packing import pack, piece_bounds, plan_sequences, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]


def best_fit_count(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_plan_is_whole_and_as_good_as_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([5, 12, 30, 64])
        lengths = [rng.randint(1, capacity if rng.random() < 0.5 else max(1, capacity // 4)) for _ in range(rng.randint(0, 80))]
        sequences, ranks = defaultdict(list), set()
        for length, first_rank, pieces, first, per_sequence, offset in plan_sequences(Counter(lengths), capacity):
            for i in range(pieces):
                ranks.add((length, first_rank + i))
                sequences[first + i // per_sequence].append((offset + i % per_sequence * length, length))
        assert ranks == {(length, i) for length, n in Counter(lengths).items() for i in range(n)}
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        assert len(sequences) <= best_fit_count(lengths, capacity)


def test_token_ids_equal_the_general_tokenizer():
    general = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in ["", "Plain words, and more.", "é ß 漢字 \U0001f600 \x00 <|endoftext|> it's\t\n x　y", "\n" * 5000, " " * 1_500_000 + "x"]:
        assert token_ids(text, FOLDER).tolist() == general.encode(text, add_special_tokens=False).ids
    assert token_ids("a <|endoftext|> b", FOLDER).tolist() == [64, 220, 50256, 275]
    assert len(token_ids(None, FOLDER)) == 0


def test_pieces_put_together_give_the_documents(spark):
    texts = {1: None, 2: "", 3: "word " * 3000, 4: "short text", 5: "short text", 6: "x y z " * 200}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    rows = pack(docs, FOLDER, capacity=128).withColumn("ids_crc32", F.crc32("ids")).collect()
    for doc, text in texts.items():
        ids = np.append(token_ids(text, FOLDER), 2).astype("<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == piece_bounds(len(ids), 128)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length]) for r in own]
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [len(r.ids) for r in own] == [4 * r.length for r in own]
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 128
    assert pack(docs.limit(0), FOLDER).count() == 0
