from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from skytrace.llm.sharding import edit_map, shard_documents, sized, slot_loads


def test_shards_are_balanced_and_places_are_gapless(spark, scratch_dir):
    texts = [None, "", "é" * 50] + ["x" * (i % 97) for i in range(2000)]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shard_documents(docs, f"{scratch_dir}/maps", 8, slots=256).collect()
    assert len(rows) == len(texts)
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 8
    for shard in range(8):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert shard_documents(docs.limit(0), f"{scratch_dir}/none").count() == 0


def test_a_new_shard_takes_its_share_and_little_else_moves(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("y"), (F.col("id") % 61).cast("int")).alias("text"))
    loads = slot_loads(sized(docs, 512)).cache()
    before = edit_map(loads, 4)
    after = edit_map(loads, 5, before)
    moves = before.join(after.select("virtual_slot", F.col("shard").alias("to"), F.col("version").alias("next")), "virtual_slot")
    assert {(r.version, r.next) for r in moves.select("version", "next").distinct().collect()} == {(1, 2)}
    total, moved = moves.agg(F.sum("bytes"), F.sum(F.when(F.col("shard") != F.col("to"), F.col("bytes")))).first()
    assert 0.18 * total < moved < 0.25 * total


def test_the_stored_map_keeps_grown_data_in_place(spark, scratch_dir):
    """A later run starts from the newest map: few rows move, and slots that are empty for a while stay known."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("z"), (F.col("id") % 53).cast("int")).alias("text"))

    def shards(rows):
        placed = shard_documents(rows, f"{scratch_dir}/maps", 8, slots=256).collect()
        loads = [sum(r.size for r in placed if r.shard == s) for s in range(8)]
        assert max(loads) - min(loads) < 0.1 * sum(loads) / 8
        return {r.doc_id: r.shard for r in placed}, {r.version for r in placed}

    before, first = shards(docs.where("doc_id < 3800"))
    after, second = shards(docs.union(docs.where("doc_id = 1")))
    assert (first, second) == ({1}, {2})
    assert sum(after[i] != shard for i, shard in before.items()) < 0.1 * len(before)
    shards(docs.where("doc_id < 1000"))
    assert spark.read.parquet(f"{scratch_dir}/maps/version=3").count() == 256
