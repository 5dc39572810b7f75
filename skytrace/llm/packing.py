"""Packing tokenised documents into training sequences of a fixed length.

The packing is planned on the number of pieces of each length, which has at most
``capacity`` entries however large the corpus is. Pieces longer than a third of
a sequence come first: at most two of them fit together, so the longest is
matched with the longest partner that fits. The shorter pieces then fill the
tightest gaps left. Equal lengths are planned together, so the plan stays small,
and every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .common import documents_of

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Groups in which the pieces of one length are ranked.
RANK_GROUPS = 4096
#: Token ids that a task gathers before it hands them on.
TOKENS_AT_ONCE = 2_000_000
#: How the vocabulary's byte-pair encoding splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoders(folder: str) -> tuple:
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = {token.content: number for number, token in plain.get_added_tokens_decoder().items()}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return fast, plain


def token_ids(text: str | None, tokenizer_dir: str) -> np.ndarray:
    """Token ids of a whole text as little-endian unsigned 32-bit integers; none for null.

    Strings that spell a special token get its id. The rank-table encoder
    is several times faster than the general one and gives the same ids; it
    refuses some texts with millions of blanks in a row, which the general one
    then encodes.
    """
    fast, plain = _encoders(tokenizer_dir)
    text = (text or "").encode("utf-8", "replace").decode()
    try:
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4")


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: full pieces, after a shorter first one if need be."""
    first = length % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every piece of every document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A
    document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut.
    """
    docs = documents_of(docs)
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tokens = [], 0
            for row, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(text.as_py(), tokenizer_dir), end)
                bounds = enumerate(piece_bounds(len(ids), capacity))
                rows += [(row, piece, start, length, ids[start : start + length].tobytes()) for piece, (start, length) in bounds]
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield table(batch, rows)
                    rows, tokens = [], 0
            if rows:
                yield table(batch, rows)

    def table(batch: pa.RecordBatch, rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        row, *columns = zip(*rows)
        types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns, types)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {key}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Plan all sequences from the number of pieces of each length.

    Returns runs ``(length, first_rank, pieces, first_sequence, per_sequence,
    offset)``: the pieces of one length, from ``first_rank`` on, go
    ``per_sequence`` to a sequence, side by side from ``offset`` on.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    rank: dict[int, int] = defaultdict(int)
    runs = []
    #: Sequences that hold the same lengths so far, by the gap they have left: (first sequence, how many).
    open_with: dict[int, list[tuple[int, int]]] = defaultdict(list)
    gaps: list[int] = []
    sequences = 0

    def place(length: int, per_sequence: int, first: int, n: int, offset: int) -> None:
        runs.append((length, rank[length], n * per_sequence, first, per_sequence, offset))
        rank[length] += n * per_sequence
        left[length] -= n * per_sequence
        gap = capacity - offset - length * per_sequence
        if gap and n:
            if not open_with[gap]:
                insort(gaps, gap)
            open_with[gap].append((first, n))

    for length in left:
        if 3 * length <= capacity:
            break
        while left[length]:
            partner = next((x for x in left if x <= min(length, capacity - length) and 3 * x > capacity and left[x] > (x == length)), None)
            if partner is None:
                n = left[length]
                place(length, 1, sequences, n, 0)
            elif partner == length:
                n = left[length] // 2
                place(length, 2, sequences, n, 0)
            else:
                n = min(left[length], left[partner])
                runs.append((length, rank[length], n, sequences, 1, 0))
                rank[length] += n
                left[length] -= n
                place(partner, 1, sequences, n, length)
            sequences += n

    for length in left:
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_with[gap].pop()
                if not open_with[gap]:
                    gaps.pop(at)
            else:
                gap, first, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            per_sequence = min(gap // length, left[length])
            filled = min(n, left[length] // per_sequence)
            place(length, per_sequence, first, filled, capacity - gap)
            if filled < n:
                if not open_with[gap]:
                    insort(gaps, gap)
                open_with[gap].append((first + filled, n - filled))
    return runs


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every piece of :func:`pieces` with its ``sequence_id`` and its ``offset`` there.

    Pieces lie side by side from offset 0 and no sequence holds more than
    ``capacity`` tokens: the ``ids`` of a sequence's pieces, joined in the order
    of their offsets, are the training sequence. Equal documents and repeated
    rows are packed as often as they come. An empty table gives no sequence.

    The pieces are kept as compressed columns in the run's folder, because the
    plan needs only their lengths.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    content = F.crc32("ids")
    salt = F.pmod(F.xxhash64("doc_id", "piece", content), F.lit(RANK_GROUPS))
    cut = pieces(docs, tokenizer_dir, capacity, end_id).withColumns({"content": content, "salt": salt})
    cut.write.option("compression", "zstd").parquet(at)
    cut = spark.read.schema(cut.schema).parquet(at)
    groups = cut.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    groups = groups.select("length", "salt", before.alias("before"))
    in_group = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "content")) - 1
    ranked = cut.withColumn("in_group", in_group).join(groups, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("in_group"))

    counts = {row["length"]: row["n"] for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _placing(plan_sequences(counts, capacity))
    columns = ["doc_id", "piece", "start", "length", "ids"]
    return ranked.select(*columns, place("length", "rank").alias("place")).select(*columns, "place.*")


def _placing(runs: list[tuple[int, int, int, int, int, int]]):
    """A column function that gives ranked pieces their places; ``runs`` has a few thousand entries at most."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 6)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1
        _, first_rank, _, first, per_sequence, offset = table[run].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + nth // per_sequence, "offset": offset + nth % per_sequence * length.to_numpy()})

    return place
