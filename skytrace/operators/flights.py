"""Flights: an aircraft's airborne observations split at long contact gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..functions.geo import great_circle_km
from .sessions import sessionize

# A silence longer than this ends a flight.
FLIGHT_GAP_SECONDS = 600


def positioned_airborne(parsed: DataFrame) -> DataFrame:
    """Identified airborne observations with an event time and finite coordinates."""
    return parsed.where(
        F.col("icao24").isNotNull()
        & (F.col("on_ground") == F.lit(False))
        & F.col("api_event_time").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )


def flight_instants(observations: DataFrame) -> DataFrame:
    """Positioned airborne observations merged into one row per aircraft and event time.

    ``observations`` carry ``msg_offset``. Merging runs before the shuffle, so
    repeated messages cost nothing downstream. The instant's position is the
    one of its earliest message by offset; offsets are unique, so the choice
    does not depend on arrival order, and the pick is a fixed-width aggregate
    that Spark hashes rather than sorts. The top altitude ignores missing and
    NaN barometric altitudes.
    """
    return observations.groupBy("icao24", "api_event_time").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(nan_to_null("baro_altitude")).alias("top_baro_altitude_m"),
        F.min_by("latitude", "msg_offset").alias("latitude"),
        F.min_by("longitude", "msg_offset").alias("longitude"),
    )


def flight_segments(instants: DataFrame, gap_seconds: float = FLIGHT_GAP_SECONDS, block_seconds: int = 3600) -> DataFrame:
    """One row per flight: first and last event time, duration, distance flown and top altitude.

    ``instants`` come from :func:`flight_instants`. A flight ends where the
    next instant comes more than ``gap_seconds`` later. The distance is the
    sum of great-circle legs between consecutive instants of the flight.
    ``instants`` is read twice (rows and block summaries), so a costly input
    is best materialized first.
    """
    sessions = sessionize(
        instants, ["icao24"], "api_event_time", gap_seconds, block_seconds, carry=("latitude", "longitude")
    )
    leg = F.when(
        F.col("session_start") < F.col("api_event_time"),
        great_circle_km("prev.latitude", "prev.longitude", "latitude", "longitude"),
    ).otherwise(F.lit(0.0))
    return (
        sessions.groupBy("icao24", F.col("session_start").alias("flight_start"))
        .agg(
            F.max("api_event_time").alias("flight_end"),
            F.sum("observations").alias("observations"),
            F.sum(leg).alias("distance_km"),
            F.max("top_baro_altitude_m").alias("top_baro_altitude_m"),
        )
        .select(
            "icao24",
            "flight_start",
            "flight_end",
            ((F.unix_micros("flight_end") - F.unix_micros("flight_start")) / F.lit(1e6)).alias("duration_s"),
            "observations",
            "distance_km",
            "top_baro_altitude_m",
        )
    )


def ground_changes(observations: DataFrame, block_seconds: int = 3600, with_offset: bool = False) -> DataFrame:
    """Every take-off and landing: an observation whose ground status differs from the one before.

    ``observations`` carry ``msg_offset``, an aircraft address, an event time and
    a ground status. Messages of one aircraft and time count as one, the first
    by offset, so repeated messages change nothing. ``with_offset`` adds its offset.
    """
    offset = ["msg_offset"] if with_offset else []
    values = F.struct("on_ground", "callsign", "origin_country", "latitude", "longitude", *offset)
    instants = observations.groupBy("icao24", "api_event_time").agg(F.min_by(values, "msg_offset").alias("v"))
    instants = instants.select("icao24", "api_event_time", "v.*")
    in_order = sessionize(instants, ["icao24"], "api_event_time", 0, block_seconds, carry=("on_ground",))
    return in_order.where(F.col("prev.on_ground") != F.col("on_ground")).select(
        "icao24",
        F.col("api_event_time").alias("event_time"),
        F.when(F.col("on_ground"), F.lit("LANDING")).otherwise(F.lit("TAKEOFF")).alias("movement"),
        F.col("prev.time").alias("previous_time"),
        "callsign",
        "origin_country",
        "latitude",
        "longitude",
        *offset,
    )
