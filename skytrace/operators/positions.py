"""The position log and the newest position per aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import event_date, run_time
from ..schemas import LATEST_STATE_COLUMNS, POSITION_COLUMNS, POSITION_HISTORY_COLUMNS
from .parsing import parse_messages


def position_log(parsed: DataFrame, now: Column | None = None) -> DataFrame:
    """Every identified observation with an event time and both coordinates.

    Grounded aircraft, unknown ground flags, retried copies and repeats all
    stay: this is a log, not a latest-state table.
    """
    return (
        parsed.where(
            F.col("icao24").isNotNull()
            & F.col("api_event_time").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .withColumn("processed_at", run_time(now))
        .select(*POSITION_COLUMNS)
    )


def position_candidates(parsed_with_offset: DataFrame) -> DataFrame:
    """Parsed messages that may become an aircraft's latest state."""
    return parsed_with_offset.where(
        F.col("icao24").isNotNull()
        & F.col("api_event_time").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def position_history(messages: DataFrame) -> DataFrame:
    """Positions by UTC event date, without retried copies, each with a digest of its message.

    Of messages with equal key and value only the one with the smallest offset
    counts. Equal ones of another part of the log have the same date and digest.
    """
    digest = F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256)
    positions = position_candidates(parse_messages(messages.withColumn("digest", digest), carry=("msg_offset", "digest")))
    row = F.struct("msg_offset", *[c for c in POSITION_HISTORY_COLUMNS if c not in ("event_date", "msg_offset")])
    return (
        positions.groupBy("digest")
        .agg(F.min(row).alias("first"))
        .select("digest", "first.*")
        .select(event_date("api_event_time").alias("event_date"), *POSITION_HISTORY_COLUMNS[1:], F.unhex("digest").alias("digest"))
    )


_VALUE_COLUMNS = [c for c in LATEST_STATE_COLUMNS if c not in ("icao24", "api_event_time", "last_contact_time", "msg_offset")]


def newest_state() -> Column:
    """The aggregate that picks an aircraft's newest candidate.

    A struct compares field by field, with null below any value, so the
    maximum of ``(api_event_time, last_contact_time, msg_offset, values...)``
    is the newest event, then the newest contact, then the latest offset. The
    maximum is associative, so it is combined before the shuffle and merges
    across micro-batches in any order.
    """
    return F.max(
        F.struct(
            F.col("api_event_time"),
            F.col("last_contact_time"),
            F.col("msg_offset"),
            *[F.col(c) for c in _VALUE_COLUMNS],
        )
    )


def latest_state_per_aircraft(candidates: DataFrame) -> DataFrame:
    """One row per aircraft address: its newest positioned observation."""
    return flatten_latest(candidates.groupBy("icao24").agg(newest_state().alias("newest")))


def flatten_latest(grouped: DataFrame) -> DataFrame:
    """Turn ``icao24, newest`` rows back into the latest-state columns."""
    return grouped.select("icao24", "newest.*").select(*LATEST_STATE_COLUMNS)
