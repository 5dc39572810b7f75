"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are compared as sequences of words. The patterns are all runs of
``window`` words of the benchmark items. The search looks at the two words that
would end a pattern: a shift table tells how far the next possible end is, most
often the whole window, so most words are never looked at. Where a pattern may
end, the bucket of those two words holds the patterns to compare with.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of, new_name, saved

WINDOW = 10
#: Benchmark text that one search holds, in bytes. A larger benchmark is searched for in several passes.
BLOCK_BYTES = 4_000_000
#: Lowers A-Z and turns every other ASCII character but a-z and 0-9 into a blank.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any characters beyond ASCII, in UTF-8 with A-Z lowered."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WuManber:
    """Patterns of one length, each with the keys of the items it comes from."""

    def __init__(self, patterns: Iterable[tuple[tuple[bytes, ...], int]], length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        for words, item in patterns:
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.buckets[words[-self.block :]][b" ".join(words)].add(item)
        self.buckets = {block: dict(bucket) for block, bucket in self.buckets.items()}

    def search(self, words: list[bytes]) -> Iterable[tuple[int, int, set[int]]]:
        """First word, end and items of every occurrence in ``words``."""
        end, block, length, shift, furthest = self.length, self.block, self.length, self.shift, self.furthest
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = shift.get(last, furthest)
            if not step:
                items = self.buckets[last].get(b" ".join(words[end - length : end]))
                if items:
                    yield end - length, end, items
                step = 1
            end += step


def matchers(texts: list[str | None], window: int = WINDOW) -> list[WuManber]:
    """One search per pattern length; an item's number in ``texts`` is its key.

    An item with fewer words than ``window`` is one pattern, all its words; one
    without words has none.
    """
    patterns = defaultdict(list)
    for item, text in enumerate(texts):
        words = tuple(words_of(text))
        length = min(window, len(words))
        patterns[length] += [(words[i : i + length], item) for i in range(len(words) - length + 1) if length]
    return [WuManber(found, length) for length, found in sorted(patterns.items()) if found]


def marked(docs: DataFrame, items: DataFrame, column: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a new ``column`` of the number of words in ``text`` and the stretches that ``items`` cover.

    A benchmark larger than ``block_bytes`` is searched for block by block, with
    the documents written to shared storage in between.
    """
    items = items.select("item_id", "text").filter("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _searching([str(r["item_id"]) for r in rows], matchers([r["text"] for r in rows], window))(docs["text"])
        if block:
            docs = saved(docs)
            earlier = docs[column]
            found = F.struct(found["n_words"].alias("n_words"), F.concat(earlier["hits"], found["hits"]).alias("hits"))
        docs = docs.withColumn(column, found)
    return docs


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every row of ``docs``.

    ``n_hit`` counts the document's words that lie inside an occurrence of a
    pattern, each once; ``item_ids`` lists the items that occur, sorted as
    strings. A null or empty text has no words. Items that repeat an id count as
    one, and items without an id are left out. ``items`` has ``item_id, text``.
    """
    found = marked(documents_of(docs), items, "found", window, block_bytes)
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        covered(F.col("found.hits")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("found.hits.item"))).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` no pattern of ``items`` occurs in."""
    column = new_name(docs, "found")
    return marked(docs, items, column, window, block_bytes).filter(F.size(F.col(column)["hits"]) == 0).drop(column)


def _searching(names: list[str], searches: list[WuManber]):
    """A column function that counts a text's words and lists, for each item, the stretches its occurrences cover."""

    def hits(words: list[bytes]) -> list[tuple[int, int, str]]:
        stretches: dict[int, list[list[int]]] = defaultdict(list)
        for search in searches:
            for first, end, items in search.search(words):
                for item in items:
                    own = stretches[item]
                    if own and own[-1][0] <= first <= own[-1][1]:
                        own[-1][1] = max(end, own[-1][1])
                    else:
                        own.append([first, end])
        return [(first, end, names[item]) for item, own in stretches.items() for first, end in own]

    @F.pandas_udf("n_words long, hits array<struct<first: int, end: int, item: string>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        words = map(words_of, texts)
        return pd.DataFrame([(len(w), hits(w)) for w in words], columns=["n_words", "hits"])

    return search


def covered(hits: Column) -> Column:
    """How many words the stretches cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))

    def add(state: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(hit["first"], state["reach"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"), F.greatest(state["reach"], hit["end"]).alias("reach"))

    return F.aggregate(F.array_sort(hits), start, add, lambda state: state["words"])
