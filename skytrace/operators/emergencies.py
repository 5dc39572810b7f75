"""Aircraft that transmit an emergency code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")


def emergency_sightings(parsed: DataFrame) -> DataFrame:
    """One row per aircraft, emergency code and event time, so that retried copies add nothing.

    ``parsed`` needs ``msg_offset``. Sightings of several parts of a log can be
    put together in any order: ``emergency_table`` merges equal ones.
    """
    named = F.col("callsign").isNotNull()
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        parsed.where((F.col("icao24") != "") & F.col("api_event_time").isNotNull() & F.col("squawk").isin(*EMERGENCY_CODES))
        .groupBy("icao24", "squawk", "api_event_time")
        .agg(
            F.max(F.when(named, F.struct("msg_offset", "callsign"))).alias("name"),
            F.max(F.when(placed, F.struct("msg_offset", "latitude", "longitude", "baro_altitude"))).alias("place"),
        )
    )


def emergency_table(sightings: DataFrame) -> DataFrame:
    """Per aircraft and code: when it was seen, and its last known callsign and position."""
    instants = sightings.groupBy("icao24", "squawk", "api_event_time").agg(F.max("name").alias("name"), F.max("place").alias("place"))

    def last(field: str) -> Column:
        return F.max_by(field, F.when(F.col(field).isNotNull(), F.col("api_event_time")))

    return (
        instants.groupBy("icao24", "squawk")
        .agg(
            F.min("api_event_time").alias("first_seen"),
            F.max("api_event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
            last("name").alias("name"),
            last("place").alias("place"),
        )
        .select(
            "icao24",
            "squawk",
            "first_seen",
            "last_seen",
            "observations",
            "name.callsign",
            "place.latitude",
            "place.longitude",
            "place.baro_altitude",
        )
    )
