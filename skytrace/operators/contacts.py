"""Contact with aircraft: when each was heard without a break, and where it fell silent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sessions import sessionize

#: A silence longer than this is a loss of contact.
SILENCE_SECONDS = 600


def first_observations(observations: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per aircraft and event time, with the ``values`` of its message with the smallest ``msg_offset``.

    Results over parts of a log can be put together and reduced again, in any order.
    """
    message = F.struct("msg_offset", *values)
    return observations.groupBy("icao24", "api_event_time").agg(F.min(message).alias("first")).select("icao24", "api_event_time", "first.*")


def contacts(instants: DataFrame, gap_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Each aircraft's contacts of every ``day``: its instants without a silence between them.

    A contact has its first and last time, the ground status and callsign of its
    last instant, and its last known position. It ends with the day at the
    latest, so the contacts of a day depend on nothing else.
    """
    positioned = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    position = F.struct(F.col("api_event_time").alias("position_time"), "latitude", "longitude", "baro_altitude")
    return (
        sessionize(instants, ["icao24", "day"], "api_event_time", gap_seconds)
        .groupBy("icao24", "day", F.col("session_start").alias("first_seen"))
        .agg(
            F.max("api_event_time").alias("last_seen"),
            F.max_by(F.struct("on_ground", "callsign"), "api_event_time").alias("last"),
            F.max_by(position, F.when(positioned, F.col("api_event_time"))).alias("position"),
        )
        .select("icao24", "day", "first_seen", "last_seen", "last.*", "position.*")
    )


def lost_contacts(found: DataFrame, silence_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Every silence of an aircraft last heard airborne, with its last known position.

    ``found`` are the :func:`contacts` of all days. A silence that lasts is
    reported once the newest contact of any aircraft is late enough to tell.
    """
    in_order = Window.partitionBy("icao24").orderBy("first_seen")
    known = F.when(F.col("position_time").isNotNull(), F.struct("position_time", "latitude", "longitude", "baro_altitude"))
    newest = found.select(F.max("last_seen")).scalar()
    heard_until = F.unix_micros(F.coalesce("seen_again", newest)) - F.unix_micros("last_seen")
    return (
        found.withColumn("seen_again", F.lead("first_seen").over(in_order))
        .withColumn("position", F.last(known, ignorenulls=True).over(in_order))
        .where((F.col("on_ground") == F.lit(False)) & (heard_until > int(silence_seconds * 1_000_000)))
        .select("icao24", "last_seen", "seen_again", "callsign", "position.*")
    )
