"""Health of the message feed by the hour: volume, unusable messages, retried copies and delivery delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_instant, parse_record

_COUNTS = ("messages", "unparseable", "unidentified", "no_event_time", "no_position")


def _hour(instant: str) -> Column:
    """The start of the UTC hour of an instant, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def delay_counts(messages: DataFrame) -> DataFrame:
    """Messages of each hour and delivery delay, with how many of them lack what the jobs need.

    The delay is in microseconds and null for messages without an event time. All
    figures of the report but the copies come from this table, so the log is parsed once.
    """
    parsed = messages.select(
        _hour("broker_time").alias("hour"),
        "broker_time",
        F.explode(F.array(parse_record(F.col("value").cast("string")))).alias("record"),
    ).withColumn("event_time", parse_instant("record.api_time_utc"))
    identified = F.col("record.icao24").isNotNull()
    placed = F.col("record.latitude").isNotNull() & F.col("record.longitude").isNotNull()
    return parsed.groupBy(
        "hour", (F.unix_micros("broker_time") - F.unix_micros("event_time")).alias("delay_us")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("record").isNull()).alias("unparseable"),
        F.count_if(F.col("record").isNotNull() & ~identified).alias("unidentified"),
        F.count_if(identified & F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(identified & ~placed).alias("no_position"),
    )


def first_messages(messages: DataFrame) -> DataFrame:
    """Per hour, the messages that have no equal one at a smaller offset; all others are copies.

    Only digests of the values are shuffled, one for each distinct message and task.
    """
    return (
        messages.select("msg_offset", _hour("broker_time").alias("hour"), "key", F.length("value").alias("n"), F.sha2("value", 256).alias("digest"))
        .groupBy("key", "n", "digest")
        .agg(F.min_by("hour", "msg_offset").alias("hour"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("first_messages"))
    )


def delay_percentiles(counts: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Per hour, the smallest delay in seconds that at least so many percent of its delays do not exceed.

    Exact without sorting an hour in one task: counts by whole second tell which
    seconds hold the wanted delays, and only those are ranked by the microsecond.
    """
    delays = counts.where("delay_us is not null").select("hour", "delay_us", "messages", F.expr("delay_us div 1000000").alias("second"))
    hour = Window.partitionBy("hour")
    upto = F.sum("in_second").over(hour.orderBy("second"))
    seconds = (
        delays.groupBy("hour", "second")
        .agg(F.sum("messages").alias("in_second"))
        .select("hour", "second", (upto - F.col("in_second")).alias("before"), upto.alias("upto"), F.sum("in_second").over(hour).alias("total"))
    )

    def reached(count: str, percent: int) -> Column:
        return F.col(count) * 100 >= F.col("total") * percent

    wanted = F.lit(False)
    for percent in percents.values():
        wanted |= reached("upto", percent) & ~reached("before", percent)
    in_order = Window.partitionBy("hour", "second").orderBy("delay_us")
    ranked = delays.join(seconds.where(wanted).drop("upto"), ["hour", "second"]).withColumn(
        "rank", F.col("before") + F.sum("messages").over(in_order)
    )
    return ranked.groupBy("hour").agg(
        *[(F.min(F.when(reached("rank", p), F.col("delay_us"))) / 1e6).alias(name) for name, p in percents.items()]
    )


def feed_health(counts: DataFrame, firsts: DataFrame) -> DataFrame:
    """One row per hour with messages, from ``delay_counts`` and ``first_messages`` of one log."""
    hours = counts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in _COUNTS], (F.max("delay_us") / 1e6).alias("max_delay_s"))
    percentiles = delay_percentiles(counts, {"median_delay_s": 50, "p95_delay_s": 95})
    return (
        hours.join(firsts, "hour", "left")
        .join(percentiles, "hour", "left")
        .select(
            "hour",
            *_COUNTS,
            (F.col("messages") - F.coalesce("first_messages", F.lit(0))).alias("copies"),
            "median_delay_s",
            "p95_delay_s",
            "max_delay_s",
        )
    )
