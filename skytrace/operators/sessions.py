"""Gap-based sessions of a key's instants, computed in time blocks.

A session of a key is a run of its instants in which each instant follows
the previous one by at most ``gap_seconds``. Sessions are what turns a 15 s
poll of one aircraft into flights or alert episodes.

A window over the key alone would put one busy aircraft, which may send a
large share of all messages, into a single task. Instead each key's timeline
is cut into blocks of ``block_seconds``. The ordered work runs in windows over
``(key, block)``, so a busy key spreads over as many tasks as it has blocks.
The only per-key window runs over one summary row per non-empty block; it
carries the last instant and the last session start of earlier blocks into
the next block. Its size per key is the key's time span divided by the block
length, whatever the number of messages.

Spark's ``session_window`` states the same sessions and serves the stream
form, where a watermark bounds the open state. In a batch over all history it
clusters each key's rows in one task to merge them, which the blocks avoid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def time_block(time_col: str, block_seconds: int) -> Column:
    """Index of the ``block_seconds`` block of epoch time that holds ``time_col``."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(block_seconds * MICROS))


def sessionize(
    instants: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: float,
    block_seconds: int = 3600,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each instant with the start of its session and its predecessor.

    ``instants`` holds at most one row per key and ``time_col`` (collapse
    repeated times first) and no null time. Adds ``session_start`` (the time
    of the session's first instant) and ``prev``, a struct of the previous
    instant's time and ``carry`` columns (null for a key's first instant). An
    instant starts a session when it has no predecessor or follows it by more
    than ``gap_seconds``.
    """
    keys = list(keys)
    gap_micros = int(round(gap_seconds * MICROS))
    point = F.struct(F.col(time_col).alias("time"), *[F.col(c) for c in carry])

    in_block = Window.partitionBy(*keys, "_block").orderBy(time_col)
    rows = instants.withColumn("_block", time_block(time_col, block_seconds)).withColumn(
        "_prev_in_block", F.lag(point).over(in_block)
    )

    def follows_by_more_than_gap(prev_time: Column) -> Column:
        return F.unix_micros(F.col(time_col)) - F.unix_micros(prev_time) > F.lit(gap_micros)

    # Per block: its first and last instant, and its last start that does not
    # depend on earlier blocks (any instant but the first). Times are unique per
    # key, so max_by on time picks the last instant's values; these fixed-width
    # aggregates are hashed rather than sorted.
    blocks = rows.groupBy(*keys, "_block").agg(
        F.min(F.col(time_col)).alias("_first_time"),
        F.max(F.col(time_col)).alias("_last_time"),
        *[F.max_by(c, time_col).alias(f"_last_{c}") for c in carry],
        F.max(F.when(follows_by_more_than_gap(F.col("_prev_in_block.time")), F.col(time_col))).alias("_inner_start"),
    )
    blocks = blocks.withColumn(
        "_last_point",
        F.struct(F.col("_last_time").alias("time"), *[F.col(f"_last_{c}").alias(c) for c in carry]),
    )
    over_blocks = Window.partitionBy(*keys).orderBy("_block")
    earlier = over_blocks.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carried_point", F.lag("_last_point").over(over_blocks))
    first_starts = F.col("_carried_point").isNull() | (
        F.unix_micros(F.col("_first_time")) - F.unix_micros(F.col("_carried_point.time")) > F.lit(gap_micros)
    )
    blocks = blocks.withColumn(
        "_block_last_start", F.coalesce(F.col("_inner_start"), F.when(first_starts, F.col("_first_time")))
    )
    blocks = blocks.select(
        *keys,
        "_block",
        "_carried_point",
        F.max("_block_last_start").over(earlier).alias("_carried_start"),
    )

    joined = rows.join(blocks, [*keys, "_block"], "inner")
    prev = F.coalesce(F.col("_prev_in_block"), F.col("_carried_point"))
    starts = prev.isNull() | follows_by_more_than_gap(prev.getField("time"))
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        joined.withColumn("prev", prev)
        .withColumn(
            "session_start",
            F.coalesce(F.max(F.when(starts, F.col(time_col))).over(running), F.col("_carried_start")),
        )
        .drop("_block", "_prev_in_block", "_carried_point", "_carried_start")
    )
