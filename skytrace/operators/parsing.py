"""From raw messages to typed state rows, and the filters every job starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_instant, parse_record, parse_whole_object
from ..schemas import PARSED_COLUMNS


def parse_messages(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One typed row per message: key, broker time, the 22 record fields and three instants.

    Works on batch and streaming DataFrames with the message-log columns.
    Unparseable values give a row of nulls; ``carry`` names log columns (such
    as ``msg_offset``) to keep in front of the parsed ones.

    The record is parsed once, by a generator over a one-element array. A
    plain projection would let the optimizer copy the JSON parse into every
    filter pushed below it, parsing each message once per filtered field.
    """
    carried = [F.col(c) for c in carry]
    return (
        messages.select(
            *carried,
            F.col("key").cast("string").alias("kafka_key"),
            F.col("broker_time").alias("kafka_timestamp"),
            F.inline(F.array(parse_record(F.col("value").cast("string")))),
        )
        .withColumns(
            {
                "api_event_time": parse_instant("api_time_utc"),
                "last_contact_time": parse_instant("last_contact_utc"),
                "ingested_at": parse_instant("ingested_at_utc"),
            }
        )
    )


def parsed_columns(df: DataFrame) -> DataFrame:
    """Only the 27 parsed-state columns, in their order."""
    return df.select(*PARSED_COLUMNS)


def identified_states(parsed: DataFrame) -> DataFrame:
    """States with an aircraft address; the empty address counts as one."""
    return parsed.where(F.col("icao24").isNotNull())


def is_airborne() -> F.Column:
    """``on_ground`` exactly false: an unknown ground flag is not airborne."""
    return F.col("on_ground").eqNullSafe(F.lit(False))


def airborne_states(parsed: DataFrame) -> DataFrame:
    """Identified states reported airborne."""
    return parsed.where(F.col("icao24").isNotNull() & is_airborne())


def summarizable_states(parsed: DataFrame) -> DataFrame:
    """Airborne identified states with a country and an event time: the summaries' input."""
    return parsed.where(
        F.col("icao24").isNotNull()
        & is_airborne()
        & F.col("origin_country").isNotNull()
        & F.col("api_event_time").isNotNull()
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages the jobs drop silently, with the reason.

    ``unparseable``: the value is not one whole JSON object (missing, blank,
    truncated, followed by more text, an array or a scalar). ``no_icao24``: an object without an aircraft address.
    Only the address is decoded, so the check is cheaper than a full parse.
    """
    text = F.col("value").cast("string")
    probe = parse_whole_object(text, T.StructType([T.StructField("icao24", T.StringType())]))
    checked = messages.select(
        "msg_offset", "broker_time", text.alias("value_text"), probe.alias("probe")
    )
    reason = (
        F.when(F.col("probe").isNull(), F.lit("unparseable"))
        .when(F.col("probe.icao24").isNull(), F.lit("no_icao24"))
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("msg_offset", "broker_time", "reason", "value_text")
    )
