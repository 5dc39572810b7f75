"""Byte-balanced shards over a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, for good. A versioned map
says which shard holds each slot. Balancing, or adding a shard, edits the map:
whole slots move, all other records stay where they are. Every version of the map
is kept in a folder, and each run starts from the newest. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.exports import newest_finished
from .common import documents_of, saved

SLOTS = 4096
MAP = "version int, virtual_slot int, bytes long, shard int"


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; the size is the text's UTF-8 bytes plus 1.

    A null text counts as empty. The slot depends on the id, or on the text where the id is null.
    """
    docs = documents_of(docs)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text)), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_loads(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that has any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def edit_map(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version, virtual_slot, bytes, shard``.

    Without a current map every slot is free. With one, a shard keeps its slots
    as long as they fit an equal share of all bytes, the largest first, and frees
    the rest; slots of shards that no longer exist are free too. Slots that have
    no rows now stay in the map. Free slots then
    go, the largest first, to the shard with the fewest bytes.
    """
    if current is None:
        known = loads.withColumns({"held": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        held = current.select("virtual_slot", F.col("shard").alias("held"), "version")
        known = loads.select("virtual_slot", "bytes").join(held, "virtual_slot", "full")
        known = known.withColumn("bytes", F.coalesce("bytes", F.lit(0).cast("long"))).withColumn("held", F.when(F.col("held") < shards, F.col("held")))
    by_size = [F.desc("bytes"), F.asc("virtual_slot")]
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("held").orderBy(*by_size))
    known = known.withColumn("held", F.when(filled <= share, F.col("held")))
    slot = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "held")
    table = known.agg(F.sort_array(F.collect_list(slot)).alias("slots"), (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    kept, free = F.filter("slots", lambda s: s["held"].isNotNull()), F.filter("slots", lambda s: s["held"].isNull())
    table = table.select("version", kept.alias("kept"), free.alias("free"))
    dealt = F.aggregate("free", _start(F.col("kept"), shards), _deal, lambda state: state["dealt"])
    stayed = F.transform("kept", lambda s: _entry(s, s["held"]))
    return table.select("version", F.inline(F.concat(stayed, dealt)))


def _entry(slot: Column, shard: Column) -> Column:
    return F.struct(slot["virtual_slot"].alias("virtual_slot"), slot["bytes"].alias("bytes"), shard.cast("int").alias("shard"))


def _start(kept: Column, shards: int) -> Column:
    """The bytes that each shard has kept, and no slot dealt yet."""

    def load(shard: int) -> Column:
        own = F.filter(kept, lambda s: s["held"] == shard)
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, s: total + s["bytes"])

    none = F.array().cast("array<struct<virtual_slot: int, bytes: bigint, shard: int>>")
    return F.struct(F.array(*[load(i) for i in range(shards)]).alias("loads"), none.alias("dealt"))


def _deal(state: Column, slot: Column) -> Column:
    """Give one slot to the shard with the fewest bytes."""
    loads = state["loads"]
    to = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
    loads = F.transform(loads, lambda load, i: F.when(i == to, load + slot["bytes"]).otherwise(load))
    return F.struct(loads.alias("loads"), F.concat(state["dealt"], F.array(_entry(slot, to))).alias("dealt"))


def renewed_map(loads: DataFrame, shards: int, maps: str) -> DataFrame:
    """Edit the newest slot map in the folder ``maps`` and store the result there as the next version.

    A version is never overwritten: of two runs that edit the same one, the later fails.
    """
    spark = loads.sparkSession
    newest = newest_finished(spark, maps, "version")
    number, current = (newest[0], spark.read.schema(MAP).parquet(newest[1])) if newest else (0, None)
    at = f"{maps.rstrip('/')}/version={number + 1}"
    edit_map(loads, shards, current).write.parquet(at)
    return spark.read.schema(MAP).parquet(at)


def shard_documents(docs: DataFrame, maps: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, place, version`` of every row of ``docs``.

    ``maps`` is the folder that keeps the slot maps, on storage that all tasks
    reach: the newest is edited, or the first one made, and ``version`` tells
    which one placed the rows. ``place`` numbers the rows of a shard from 0
    without gaps, slot after slot. Repeated rows keep their slot and get a place
    each. Rows with equal texts need not share a shard, as a large group of them
    would unbalance it. The join sends the starts of the slots, at most ``slots``
    rows, to all tasks.
    """
    rows = sized(docs, slots)
    loads = saved(slot_loads(rows))
    slot_map = renewed_map(loads, shards, maps)
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    starts = slot_map.join(loads.select("virtual_slot", "rows"), "virtual_slot").select("virtual_slot", "shard", "version", before.alias("before"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    placed = rows.withColumn("in_slot", in_slot).join(F.broadcast(starts), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("in_slot")).alias("place"), "version")
