"""How the tokens of two tokenizers correspond, in every text and over the whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the
text falls into groups that hold whole tokens of either. Within a group, tokens
whose bytes overlap are linked. How often two token ids are linked in the whole
corpus tells how well they correspond.

The work inside a task is done on Arrow columns for many texts at once: token ids
of all texts lie in one flat list, running sums of the tokens' lengths give their
end bytes, and one hash join on those ends finds the groups and the links.
Texts are taken in chunks. Each chunk counts its links by pair of ids; Spark adds
up these counts and hands every chunk the totals of its own pairs only. So a
frequent pair costs one row for each chunk, not one for each text, and no table
of all pairs has to fit a task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import documents_of
from .packing import SPLIT_PATTERN

#: Bytes of text that are aligned at once; a longer text is a chunk of its own.
CHUNK_BYTES = 500_000
_PAIRS = "array<struct<a:int,b:int,links:long>>"


@cache
def _byte_tokenizer(folder: str) -> tuple:
    """The byte-level tokenizer: an encoder of one text, and the bytes of every token id."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        except ValueError:  # refused by the fast encoder: millions of blanks in a row
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.int32)

    return encode, pa.array(sorted(ranks, key=ranks.get), pa.binary())


@cache
def _piece_tokenizer(folder: str) -> tuple:
    """The piece tokenizer: an encoder of many texts, and the bytes of every token id."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def token(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in pieces.encode(texts, num_threads=1)]

    return encode, pa.array(map(token, range(pieces.get_piece_size())), pa.binary())


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate([*rows, np.empty(0, np.int32)]))


def _spelled(tokens: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, vocabulary.take(tokens.flatten())), b"")


def _side(tokens: pa.ListArray, vocabulary: pa.Array, name: str) -> pa.Table:
    """One row per token: the byte where it ends, counted over all texts of the chunk, its id and its text."""
    ids = tokens.flatten()
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(vocabulary), pa.int64()).take(ids))
    return pa.table({"end": ends, name: ids, f"text_{name}": pc.list_parent_indices(tokens)})


@cache
def _written(ids: int) -> pa.Array:
    """Every token id below ``ids`` as text, followed by a comma; then all of them followed by ``|``, and by ``;``."""
    return pa.array([f"{number}{end}" for end in ",|;" for number in range(ids)])


def _group_text(links: pa.Table, ids: int, sizes: np.ndarray) -> pa.Array:
    """For every text its groups as ``a1,a2|b1;a3|b2,b3``.

    ``links`` has a row for each end byte, in order, with the tokens that end
    there. ``sizes`` is the number of tokens of every text.
    """
    ends = [links[side].is_valid().to_numpy() for side in "ab"]
    shared = ends[0] & ends[1]
    upto = [np.append(0, np.cumsum(end)[shared]) for end in ends]
    group = np.cumsum(shared) - shared
    codes = np.empty(upto[0][-1] + upto[1][-1], np.int64)
    for side, end, others, last in (("a", ends[0], upto[1], 1), ("b", ends[1], upto[0][1:], 2)):
        own = np.flatnonzero(end)
        codes[np.arange(len(own)) + others[group[own]]] = links[side].drop_null().to_numpy() + ids * last * shared[own]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, _written(ids).take(pa.array(codes))), "")
    return pc.utf8_rtrim(joined, ";")


def align_chunk(texts: pa.Array, tokenizer_dir: str) -> pa.Table:
    """``n_a, n_b, n_groups, n_links, groups, counts, pairs`` of every text; see :func:`align`."""
    encode, bytes_a = _byte_tokenizer(tokenizer_dir)
    encode_all, bytes_b = _piece_tokenizer(tokenizer_dir)
    plain = [text or "" for text in texts.to_pylist()]
    rows_a, rows_b = [encode(" " + text) for text in plain], encode_all(plain)
    expected = pa.array([b" " + text.encode() for text in plain], pa.binary())
    same = pc.and_(*[pc.equal(_spelled(_lists(rows), v), expected) for rows, v in ((rows_a, bytes_a), (rows_b, bytes_b))])
    usable = [bool(text) and ok for text, ok in zip(plain, same.to_pylist())]
    nothing = np.empty(0, np.int32)
    lists_a, lists_b = (_lists([row if ok else nothing for row, ok in zip(rows, usable)]) for rows in (rows_a, rows_b))
    a, b = _side(lists_a, bytes_a, "a"), _side(lists_b, bytes_b, "b").drop_columns("text_b")

    # Between two neighbouring ends lies one token of each side, which are linked: on both sides it is the next to end.
    ends = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    shared = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    links = pa.table({name: pc.fill_null_backward(ends[column]) for name, column in (("text", "text_a"), ("a", "a"), ("b", "b"))})
    counted = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    pairs = counted.group_by(["a", "b"], use_threads=False).aggregate([("count_all", "sum")])
    key = lambda t: pa.array((t["a"].to_numpy().astype(np.int64) << 32) + t["b"].to_numpy())
    pair = pc.index_in(key(counted), key(pairs))

    def per_text(column: pa.ChunkedArray) -> np.ndarray:
        return np.bincount(column.to_numpy(), minlength=len(texts))

    own = np.column_stack([pair.to_numpy(), counted["count_all"].to_numpy()]).astype(np.int32)
    own_ends = np.append(0, np.cumsum(per_text(counted["text"]))) * own.itemsize * 2
    counts = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(own_ends.astype(np.int32)), pa.py_buffer(own)])
    columns = {"a": (pa.int32(), pairs["a"]), "b": (pa.int32(), pairs["b"]), "links": (pa.int64(), pairs["count_all_sum"])}
    all_pairs = pa.StructArray.from_arrays([pa.array(values.to_numpy(), kind) for kind, values in columns.values()], list(columns))
    only_first = pa.array([False, *[True] * (len(texts) - 1)])
    n_a, n_b = pc.list_value_length(lists_a), pc.list_value_length(lists_b)
    return pa.table(
        {
            "n_a": pc.cast(n_a, pa.int64()),
            "n_b": pc.cast(n_b, pa.int64()),
            "n_groups": per_text(links["text"].filter(shared)),
            "n_links": per_text(links["text"]),
            "groups": _group_text(ends, max(len(bytes_a), len(bytes_b)), n_a.to_numpy() + n_b.to_numpy()),
            "counts": counts,
            "pairs": pa.ListArray.from_arrays(pa.array([0, *[len(pairs)] * len(texts)], pa.int32()), all_pairs, mask=only_first),
        }
    )


def align(docs: DataFrame, tokenizer_dir: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every text's tokens by both tokenizers, cut into groups that cover the same bytes.

    Returns ``doc_id, n_a, n_b, n_groups, n_links`` and ``groups``, the token
    ids as ``a1,a2|b1;a3|b2,b3``. :func:`link_strengths` reads the other
    columns: ``chunk``; ``counts``, the links of a text by pair of ids, as 32-bit
    integers (the pair's place in the chunk, then its links); and in the first row
    of each chunk all ``pairs`` of the chunk.

    Text that spells a special token is plain text. A text that is null or
    empty, or whose bytes one of the tokenizers changes, has no tokens.
    """
    docs = documents_of(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()))
            start = 0
            while start < len(batch):
                end = max(start + 1, np.searchsorted(sizes, sizes[start] + chunk_bytes, side="right") - 1)
                part = batch.slice(start, end - start)
                found = align_chunk(part.column("text"), tokenizer_dir)
                chunk = pa.array(np.full(len(part), number))
                yield from found.add_column(0, "doc_id", part.column("doc_id")).add_column(1, "chunk", chunk).combine_chunks().to_batches()
                number, start = number + 1, end

    key = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string"
    return docs.mapInArrow(run, f"doc_id {key}, chunk long, {counts}, counts binary, pairs {_PAIRS}")


def link_strengths(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum``, without the columns only needed here.

    The count of a pair of ids is how many links of the corpus hold it.
    ``count_sum`` adds up the counts of a text's links; ``n_best`` is how many
    of them have the highest count of their second id. ``aligned`` is a result
    of :func:`align`, with any columns added or left out, and is read several
    times, so it should be stored first.
    """
    kept = [c for c in aligned.columns if c not in ("chunk", "counts", "pairs")]
    pairs = aligned.where("pairs is not null").select("chunk", F.posexplode("pairs").alias("pair", "ids"))
    pairs = pairs.select("chunk", "pair", "ids.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("links").alias("total"))
    best = F.max("total").over(Window.partitionBy("b"))
    totals = totals.withColumn("best", (F.col("total") == best).cast("long"))
    looked_up = pairs.join(totals, ["a", "b"]).select(F.col("chunk").alias("of_chunk"), "pair", "total", "best")

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        counts = texts["counts"].to_pylist()
        pair, links = np.frombuffer(b"".join(counts), np.int32).reshape(-1, 2).T
        totals = totals.sort_by("pair")
        offsets = np.cumsum([0, *map(len, counts)]) // (2 * links.itemsize)
        sums = []
        for column in ("best", "total"):
            values = links.astype(np.int64) * totals[column].to_numpy()[pair]
            sums.append(np.diff(np.append(0, np.cumsum(values))[offsets]))
        return texts.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    by_chunk = aligned.select(*kept, "chunk", "counts").groupBy("chunk").cogroup(looked_up.groupBy("of_chunk"))
    return by_chunk.applyInArrow(add_up, f"{fields}, n_best long, count_sum long")
