"""Removing passages that an earlier document has already, with suffix arrays.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id. Sorting all suffixes of a corpus in one place cannot
work, so the text that has to be sorted together is found first:

1. Every window has an anchor, the ``ANCHOR`` bytes in it with the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so a document is a row of runs of windows with one anchor each.
2. Whole copies of an earlier text go at once. In all other documents, only runs
   whose anchor occurs in several documents are looked at further. Equal runs are
   the same text; the smallest document keeps it.
3. The different runs with one anchor are cut down to what each shares with any
   other around the anchor, and then sorted by a suffix array. Equal windows are
   neighbours there, whatever surrounds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of, saved
from .suffixes import suffix_array

WINDOW = 50
ANCHOR = 22
#: Windows in a run, at most, so that repetitive text gives short runs too.
LONGEST_RUN = 32
#: Documents with an anchor from which on its runs are cut into single windows, which spread over all tasks.
COMMON = 200_000
#: Bytes sorted by one suffix array; a few related runs fit, and small tables are fast.
SORTED_TOGETHER = 3_000
PLACES_FOR_ANCHOR = WINDOW - ANCHOR + 1
#: Bytes beside its anchor that a window can have.
BESIDE = WINDOW - ANCHOR
MULTIPLIER = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the multiplier and of its inverse, modulo 2**64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, m, np.uint64))) for m in (MULTIPLIER, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(32)


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of each run, and the hashes of all possible anchors.

    Texts shorter than a window have no runs.
    """
    n = len(data)
    if n < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    powers, inverse = _powers(max(12, n.bit_length()))
    values = _mixed(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(data, np.uint8)]
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:n]))
    smallest = hashes = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    reach, wanted = 1, PLACES_FOR_ANCHOR
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    start = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    size = np.diff(np.append(start, len(smallest)))
    parts = -(-size // LONGEST_RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, size = np.repeat(start, parts) + nth * LONGEST_RUN, np.repeat(size, parts) - nth * LONGEST_RUN
    return start, np.minimum(size, LONGEST_RUN), smallest[start], hashes


def _codes(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """A short form of anchor hashes: the bucket and 32 more bits. Rare clashes only cost time."""
    return (anchors >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | anchors & np.uint64(0xFFFFFFFF)


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and length of the documents whose whole text an earlier one has."""
    hashed = docs.select("doc_id", F.octet_length("data").alias("end"), F.unhex(F.sha2("data", 256)).alias("text"))
    first = hashed.groupBy("text").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).filter("n > 1")
    return hashed.join(first, "text").filter("doc_id > first_doc").select("doc_id", "end")


def shared_anchors(docs: DataFrame, leave_out: DataFrame, buckets: int, common_from: int) -> DataFrame:
    """``doc_id, codes, common``: anchors of each document that others have too, and those that very many have.

    Documents in ``leave_out`` get no row. Anchors travel as packed arrays, one for each bucket and batch of documents;
    the ids that go with them as steps from one to the next, which compress well.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_codes(runs(bytes(t))[2], buckets)) for t in batch["data"]]
            codes = np.concatenate(found)
            owner = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f) for f in found])
            order = np.argsort(codes >> np.uint64(32), kind="stable")
            codes, owner = codes[order], owner[order]
            cuts = np.searchsorted(codes >> np.uint64(32), np.arange(buckets + 1))
            rows = [(b, codes[i:j].astype("<u4").tobytes(), np.diff(owner[i:j], prepend=0).tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            yield pd.DataFrame(rows, columns=["bucket", "codes", "owners"])

    def share(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(packed["codes"]), "<u4")
        owners = np.concatenate([np.cumsum(np.frombuffer(steps, np.int64)) for steps in packed["owners"]])
        _, which, count = np.unique(codes, return_inverse=True, return_counts=True)
        several = count[which] > 1
        order = np.argsort(owners[several], kind="stable")
        owners, codes, common = owners[several][order], codes[several][order], (count[which] >= common_from)[several][order]
        full = np.uint64(key[0]) << np.uint64(32) | codes.astype(np.uint64)
        docs, first = np.unique(owners, return_index=True)
        parts = list(zip(first, np.append(first[1:], len(owners))))
        return pd.DataFrame(
            {"doc_id": docs, "codes": [full[i:j].tobytes() for i, j in parts], "common": [full[i:j][common[i:j]].tobytes() for i, j in parts]}
        )

    packed = docs.mapInPandas(pack, "bucket int, codes binary, owners binary")
    shared = packed.groupBy("bucket").applyInPandas(share, "doc_id long, codes binary, common binary")
    return shared.join(leave_out, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("codes").alias("codes"), F.collect_list("common").alias("common"))


SPAN = "doc_id long, first int, end int"
#: A document and where in it a text starts.
Places = tuple[int, list[int]]


def _candidates(buckets: int):
    """Turn documents into runs to be compared (with ``content``) and bytes that surely go (without)."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner: dict[bytes, int] = {}
            rows = []
            for doc, data, codes, common in sorted(zip(batch["doc_id"], batch["data"], batch["codes"], batch["common"]), key=lambda r: r[0]):
                data = bytes(data)
                start, size, anchor, hashes = runs(data)
                code = _codes(anchor, buckets)
                wanted = np.isin(code, np.frombuffer(b"".join(codes), np.uint64))
                start, size, anchor, code = start[wanted], size[wanted], anchor[wanted], code[wanted]
                middle = hashes[start[:, None] + np.arange(PLACES_FOR_ANCHOR)].argmin(axis=1) if len(start) else start
                single = np.isin(code, np.frombuffer(b"".join(common), np.uint64))
                gone: list[list[int]] = []
                for first, windows, key, cut, mid in zip(*(x.tolist() for x in (start, size, anchor.view(np.int64), single, middle))):
                    step = 1 if cut else windows
                    for at in range(first, first + windows, step):
                        end = at + step + WINDOW - 1
                        content = data[at:end]
                        if owner.setdefault(content, doc) < doc:
                            if gone and gone[-1][1] >= at:
                                gone[-1][1] = end
                            else:
                                gone.append([at, end])
                        else:
                            rows.append((_window_key(content) if cut else key, doc, at, end, 0 if cut else mid, content))
                rows += [(doc, doc, at, end, 0, None) for at, end in gone]
            yield pd.DataFrame(rows, columns=["key", "doc_id", "first", "end", "anchor_at", "content"])

    return of


def _window_key(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans to remove, from candidates ordered by key; the candidates of one key may cross batches."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        unfinished = held["key"] == held["key"].iloc[-1]
        yield _spans(held[~unfinished])
        held = held[unfinished]
    if held is not None:
        yield _spans(held)


def _spans(rows: pd.DataFrame) -> pd.DataFrame:
    sure = rows["content"].isna()
    found = list(rows.loc[sure, ["doc_id", "first", "end"]].itertuples(index=False, name=None))
    texts: list[bytes] = []
    owners: list[Places] = []
    waiting = 0

    def smallest_owners(placed: Iterable[tuple[int, int, bytes, int]]) -> dict[bytes, tuple[int, list[int], int]]:
        """Equal texts are removed from all but their smallest document."""
        owners: dict[bytes, tuple[int, list[int], int]] = {}
        for doc, at, text, anchor_at in sorted(placed):
            smallest, places, _ = owners.setdefault(text, (doc, [], anchor_at))
            if smallest < doc:
                found.append((doc, at, at + len(text)))
            else:
                places.append(at)
        return owners

    def compare_key(group: list[tuple[int, int, bytes, int]]) -> None:
        nonlocal waiting
        different = smallest_owners(group)
        if len(different) > 1:
            shared = shared_parts([(text, anchor_at) for text, (_, _, anchor_at) in different.items()])
            parts = zip(different.items(), shared)
            different = smallest_owners((d, at + i, text[i:j], 0) for (text, (d, places, _)), (i, j) in parts if j - i >= WINDOW for at in places)
        if len(different) > 1:
            texts.extend(different)
            owners.extend((doc, places) for doc, places, _ in different.values())
            waiting += sum(map(len, different))

    key, group = None, []
    asked = rows.loc[~sure, ["key", "doc_id", "first", "content", "anchor_at"]]
    for of_key, *row in asked.itertuples(index=False, name=None):
        if of_key != key:
            compare_key(group)
            key, group = of_key, []
            if waiting > SORTED_TOGETHER:
                found += repeated_windows(texts, owners)
                texts, owners, waiting = [], [], 0
        group.append(tuple(row))
    compare_key(group)
    found += repeated_windows(texts, owners)
    return pd.DataFrame(found, columns=["doc_id", "first", "end"])


def shared_parts(texts: list[tuple[bytes, int]]) -> list[tuple[int, int]]:
    """Start and end of the part of each text that can lie in a window of another one, around their common anchor.

    The texts come with the place of the anchor. A text that has it more than
    once can be laid over others in several ways: all of them count for the
    others, and the text itself is left whole.
    """
    places = [_places(text, text[at : at + ANCHOR]) for text, at in texts]
    reach = [[0] * len(texts), [0] * len(texts)]
    for side, reached in enumerate(reach):
        beside = []
        for number, (text, _) in enumerate(texts):
            for at in places[number]:
                near = text[at + ANCHOR : at + WINDOW] if side else text[max(0, at - BESIDE) : at][::-1]
                beside.append((int.from_bytes(near.ljust(BESIDE, b"\0"), "big"), number))
        beside.sort()
        for (a, i), (b, j) in pairwise(beside):
            common = BESIDE - ((a ^ b).bit_length() + 7) // 8
            reached[i], reached[j] = max(reached[i], common), max(reached[j], common)
    parts = []
    for (text, at), of_text, left, right in zip(texts, places, *reach):
        whole = len(of_text) > 1
        parts.append((0, len(text)) if whole else (max(0, at - left), min(len(text), at + ANCHOR + right)))
    return parts


def _places(text: bytes, part: bytes) -> list[int]:
    """Where ``part`` starts in ``text``, overlaps included."""
    found = [text.find(part)]
    while found[-1] >= 0:
        found.append(text.find(part, found[-1] + 1))
    return found[:-1]


def repeated_windows(texts: list[bytes], owners: list[Places]) -> list[tuple[int, int, int]]:
    """Stretches ``(doc, first, end)`` of windows that a text of a smaller document has too.

    ``owners`` gives the smallest document of each text and all its places there.
    """
    if len(texts) < 2:
        return []
    joined = b"\0".join(texts)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(size + 1) - size - 1
    windows = size - WINDOW + 1
    text_of = np.full(len(joined), -1)
    text_of[np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())] = np.repeat(np.arange(len(texts)), windows)
    order = suffix_array(joined)
    order = order[text_of[order] >= 0]
    symbols = np.frombuffer(joined, np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)[order]
    new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
    doc = np.array([d for d, _ in owners], np.int64)[text_of[order]]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    gone = np.sort(order[smallest < doc])
    if not len(gone):
        return []
    breaks = np.flatnonzero((np.diff(gone) != 1) | (np.diff(text_of[gone]) != 0)) + 1
    spans = []
    for part in np.split(gone, breaks):
        text = text_of[part[0]]
        document, places = owners[text]
        first = int(part[0] - begin[text])
        spans += [(document, at + first, at + first + len(part) + WINDOW - 1) for at in places]
    return spans


def _merged(firsts: Iterable[int], ends: Iterable[int]) -> list[tuple[int, int]]:
    """The stretches that the given ones cover together, in order; those that touch are one."""
    spans: list[tuple[int, int]] = []
    for first, end in sorted(zip(firsts, ends)):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def _kept(data: Column, removed: Column) -> Column:
    """The bytes of ``data`` outside the ``removed`` spans, which are in order and apart."""
    begins = F.concat(F.array(F.lit(0)), removed["end"])
    ends = F.concat(removed["first"], F.array(F.octet_length(data)))
    parts = F.zip_with(begins, ends, lambda begin, end: F.substring(data, begin + 1, end - begin).cast("string"))
    return F.when(F.size(removed) == 0, data).otherwise(F.array_join(parts, "").cast("binary"))


def repeated_passages(docs: DataFrame, common_from: int = COMMON) -> DataFrame:
    """``doc_id, removed, kept`` of every row of ``docs``.

    ``removed`` lists the byte spans ``first, end`` that go, in order, and ``kept``
    holds the bytes that stay. A span may begin or end inside a character;
    ``make_valid_utf8`` turns ``kept`` into a clean string.

    ``doc_id`` is an integer that names one text. Texts are taken as UTF-8 and a
    null text as empty. Matches never cross documents, and all strings are judged
    on the texts as they came. Documents without an id are returned whole and do
    not count as earlier than others; nor do rows of the same id. ``common_from``
    is the number of documents from which on an anchor counts as very common; it
    changes how the work is spread, not the result.
    """
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents_of(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    #: Both joins read this one shuffle of the texts. Its key is never null, so neither adds a filter to it.
    placed = docs.withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63)))).repartition("id")
    long_enough = docs.filter(f"doc_id is not null and octet_length(data) >= {WINDOW}")
    copies = saved(later_copies(long_enough))
    shared = shared_anchors(long_enough, copies, buckets, common_from).withColumnRenamed("doc_id", "id")
    compared = placed.join(shared, "id").mapInPandas(_candidates(buckets), f"key long, {SPAN}, anchor_at int, content binary")
    spans = compared.repartition("key").sortWithinPartitions("key").mapInPandas(_repeated, SPAN)
    spans = spans.union(copies.select("doc_id", F.lit(0), "end"))
    by_document = spans.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))

    @F.pandas_udf("array<struct<first: int, end: int>>")
    def merged(firsts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_merged(*row) for row in zip(firsts, ends)], dtype=object)

    joined = placed.join(by_document.select("id", merged("firsts", "ends").alias("removed")), "id", "left")
    data = F.coalesce("data", F.lit(b""))
    inside = F.filter("removed", lambda s: s["first"] < F.octet_length(data))
    inside = F.transform(inside, lambda s: F.struct(s["first"].alias("first"), F.least(s["end"], F.octet_length(data)).alias("end")))
    none = F.array().cast("array<struct<first: int, end: int>>")
    judged = joined.select("doc_id", data.alias("data"), F.coalesce(inside, none).alias("removed"))
    return judged.select("doc_id", "removed", _kept(F.col("data"), F.col("removed")).alias("kept"))
