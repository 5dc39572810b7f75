from __future__ import annotations

import hashlib
import random

import pytest

from skytrace.llm import passages
from skytrace.llm.queries import passage_counts
from skytrace.llm.suffixes import suffix_array


def plain_removal(rows):
    first = {}
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, data in texts:
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], doc), doc)
    result = []
    for doc, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        starts = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        result.append((doc, len(data), sum(gone), starts, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def removed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, passage_counts(passages.repeated_passages(docs, **options)).collect()))


def test_suffix_array_matches_sorting():
    rng = random.Random(0)
    for _ in range(3_000):
        text = bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 25))) * rng.choice([1, 1, 3])
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("common", [10, 200_000])
def test_removal_matches_all_windows(spark, common):
    rng = random.Random(common)
    pool = [" ".join(rng.choice(["alpha", "be", "gam ma", "ép", "zz zz", "\n"]) for _ in range(rng.randint(5, 60))) for _ in range(6)]
    rows = [(1000, None), (1001, ""), (1002, "é" * 49), (1003, pool[0] * 40), (1004, pool[0] * 40)]
    for doc in rng.sample(range(1000), 60):
        parts = [rng.choice(pool)[rng.randint(0, 20) :] if rng.random() < 0.6 else str(rng.random()) for _ in range(rng.randint(0, 6))]
        rows.append((doc, "".join(parts)))
    assert removed(spark, rows, common_from=common) == plain_removal(rows)


def test_periodic_texts(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["ab", "xyxyz", "abcdefghijk"]) * rng.randint(5, 60) + "q" * rng.randint(0, 200)) for i in range(50)]
    assert removed(spark, rows) == plain_removal(rows)


def test_rows_without_id_stay_whole(spark):
    text = "some words " * 10
    assert [r[2] for r in removed(spark, [(1, text), (2, text)])] == [0, len(text)]
    rows = passages.repeated_passages(spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")).collect()
    assert [(r.removed, bytes(r.kept)) for r in rows] == [([], text.encode())] * 2
    assert removed(spark, []) == []


def test_kept_text_and_removed_spans_are_returned(spark):
    passage = "é passage that both of the documents have, word for word, "
    docs = spark.createDataFrame([(1, passage), (2, f"Before. {passage}After.")], "doc_id long, text string")
    first, second = sorted(passages.repeated_passages(docs).collect())
    assert (first.removed, bytes(first.kept)) == ([], passage.encode())
    assert [tuple(s) for s in second.removed] == [(8, 8 + len(passage.encode()))]
    assert bytes(second.kept) == b"Before. After."
