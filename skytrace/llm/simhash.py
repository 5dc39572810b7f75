"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Documents link when their fingerprints differ in few bits. To
find the links without comparing all pairs, the 64 bits are cut into blocks:
two fingerprints that differ in at most ``max_distance`` bits agree on all bits
of some ``blocks - max_distance`` blocks, so they meet in the shard named by
those bits. A BK-tree over the members of a shard then answers which of them lie
within the distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bktree import join_within
from .common import documents_of, saved
from .components import connected_components

HASH_SEED = 42
BLOCKS = 6
#: Members of a shard that one task compares at a time. Larger shards are dealt out in pairs of blocks.
SHARD_BLOCK = 8_192
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of one text.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text
    with fewer words than a shingle has one shingle, all its words; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in shingles), "<u8", len(words) - span + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer, of every document."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents_of(docs).select("doc_id", bits("text").alias("bits"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``max_distance`` differing bits, the document itself included.
    ``fingerprint`` has 16 hexadecimal digits. Texts that are null or without
    words have fingerprint 0 and link to each other. A null ``doc_id`` gets its
    row but never names a component unless all of its component are null.
    Repeated rows are returned as often as they come.
    """
    marked = saved(fingerprints(docs, shingle_words))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    links = fingerprint_links(nodes.select("bits"), max_distance)
    roots = connected_components(links)
    groups = saved(nodes.join(roots, nodes["bits"] == roots["node"], "left").select("bits", "first_doc", F.coalesce("root", "bits").alias("root")))
    named = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    components = groups.join(named, "root").select("bits", "component_id")
    return marked.join(components, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest ``doc_id`` of its near-duplicate group.

    A ``doc_id`` names a document: rows that repeat one stay together. Rows
    without a ``doc_id`` stay, as nothing names them for removal.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    later = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("later_doc")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_doc"], "left_anti")


def fingerprint_links(nodes: DataFrame, max_distance: int, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_distance`` bits, directly or over others.

    ``nodes`` holds distinct fingerprints in ``bits``. A shard that holds more
    than ``SHARD_BLOCK`` of them is dealt into blocks, and each pair of its
    blocks meets in a cell of its own, so no task holds a whole large shard. A
    cell returns fewer links than it has members.
    """
    if not 0 <= max_distance < blocks:
        raise ValueError("max_distance must be less than the number of blocks")
    members = nodes.select("bits", F.explode(F.array(*shard_keys(F.col("bits"), max_distance, blocks))).alias("shard"))
    shared = members.groupBy("shard").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / SHARD_BLOCK).cast("int")
    dealt = members.join(shared, "shard").select("bits", "shard", parts.alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
    cells = F.expr("transform(sequence(0, parts - 1), p -> least(p, part) * parts + greatest(p, part))")
    dealt = dealt.select("bits", "shard", F.explode(cells).alias("cell"))
    ordered = dealt.repartition("shard", "cell").sortWithinPartitions("shard", "cell", "bits")
    return ordered.mapInPandas(_links_of_cells(max_distance), "a long, b long").distinct()


def shard_keys(bits: Column, max_distance: int, blocks: int = BLOCKS) -> list[Column]:
    """One key for each choice of ``blocks - max_distance`` blocks: a hash of the choice and its bits."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_distance)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(signed))))
    return keys


def _links_of_cells(max_distance: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within each run of rows with the same shard and cell; a run may cross batches."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy(np.int64).view(np.uint64)
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(rows["shard"]) != 0) | (np.diff(rows["cell"]) != 0)
        labels = join_within(bits, np.cumsum(new) - 1, max_distance)
        joined = np.flatnonzero(labels != np.arange(len(bits)))
        return pd.DataFrame({"a": bits[joined].view(np.int64), "b": bits[labels[joined]].view(np.int64)})

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held.iloc[-1]
            unfinished = (held["shard"] == last["shard"]) & (held["cell"] == last["cell"])
            yield links(held[~unfinished])
            held = held[unfinished]
        if held is not None:
            yield links(held)

    return of
