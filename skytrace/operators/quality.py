"""Checks on the message log: repeated messages and late observations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with equal key and byte-identical value.

    Values are compared by length and SHA-256, so only these narrow columns are
    shuffled, not the values. Null keys group together, and so do null values.
    """
    return (
        messages.groupBy("key", F.length("value").alias("value_length"), F.sha2("value", 256).alias("value_sha256"))
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("key").cast("string").alias("msg_key"), "first_offset", "last_offset", "copies")
    )


def offset_blocks(low: int, high: int, max_blocks: int = 1 << 17, min_width: int = 1 << 16) -> int:
    """Width of the offset ranges that split the log into at most ``max_blocks`` blocks.

    Offsets are unique integers, so a block never holds more rows than its width.
    """
    span = max(high - low + 1, 1)
    return max(min_width, math.ceil(span / max_blocks))


def late_observations(
    observations: DataFrame,
    offset_bounds: tuple[int, int] | None = None,
    delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
    max_blocks: int = 1 << 17,
) -> DataFrame:
    """Observations more than ``delay_seconds`` behind the newest event time seen before them.

    "Before" is log order, by ``msg_offset``. The running maximum over the
    whole log is computed without moving the log to one task: the offsets are
    cut into fixed-width blocks; inside a block a window gives the maximum of
    the earlier rows, and the maxima of all earlier blocks come from a small
    table with one row per block (at most ``max_blocks`` rows, so it is
    broadcast). ``observations`` needs ``msg_offset``, ``icao24``,
    ``origin_country`` and ``api_event_time``.
    """
    if offset_bounds is None:
        row = observations.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        offset_bounds = (row[0], row[1]) if row and row[0] is not None else (0, 0)
    low, high = offset_bounds
    width = offset_blocks(low, high, max_blocks)

    blocked = observations.select(
        "msg_offset",
        "icao24",
        "origin_country",
        "api_event_time",
        F.expr(f"(msg_offset - {int(low)}) div {int(width)}").alias("block"),
    )
    block_max = blocked.groupBy("block").agg(F.max("api_event_time").alias("block_max"))
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select(
        "block", F.max("block_max").over(earlier_blocks).alias("prior_blocks_max")
    )
    earlier_rows = Window.partitionBy("block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = blocked.withColumn("in_block_max", F.max("api_event_time").over(earlier_rows)).join(
        F.broadcast(prior_blocks), "block"
    )
    max_prior = F.greatest(F.col("in_block_max"), F.col("prior_blocks_max"))
    lateness = (F.unix_micros(F.col("max_prior_event_time")) - F.unix_micros(F.col("api_event_time"))) / F.lit(1e6)
    return (
        with_prior.withColumn("max_prior_event_time", max_prior)
        .withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(float(delay_seconds)))
        .select("msg_offset", "icao24", "origin_country", "api_event_time", "max_prior_event_time", "lateness_seconds")
    )


def unmatched_countries(states: DataFrame, dimension: DataFrame) -> DataFrame:
    """Countries of summarizable ``states`` that the dimension does not list, with what it may list them as.

    ``listed_country`` is the first listed country that differs only in case or
    in spaces at either end.
    """
    observed = states.groupBy("origin_country").agg(F.count(F.lit(1)).alias("observations"))
    missing = observed.join(dimension.select(F.col("country").alias("origin_country")), "origin_country", "left_anti")
    similar = dimension.groupBy(F.lower(F.trim("country")).alias("spelling")).agg(F.min("country").alias("listed_country"))
    return missing.join(similar, F.lower(F.trim("origin_country")) == F.col("spelling"), "left").drop("spelling")
