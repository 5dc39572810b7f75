"""Low-altitude and high-speed alerts on airborne observations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import nan_to_null, run_time
from ..schemas import ALERT_COLUMNS
from .parsing import airborne_states
from .sessions import sessionize

LOW_ALTITUDE = "LOW_ALTITUDE"
HIGH_SPEED = "HIGH_SPEED"


@dataclass(frozen=True)
class AlertRule:
    alert_type: str
    message: str
    predicate: Column


def low_altitude_rule(
    max_altitude_m: float = config.LOW_ALTITUDE_MAX_M, min_speed_mps: float = config.LOW_ALTITUDE_MIN_SPEED_MPS
) -> AlertRule:
    """Below ``max_altitude_m`` while faster than ``min_speed_mps``; both bounds strict."""
    return AlertRule(
        LOW_ALTITUDE,
        f"Aircraft is airborne below {max_altitude_m:g}m while moving faster than {min_speed_mps:g} m/s",
        (F.col("baro_altitude") < F.lit(max_altitude_m)) & (F.col("velocity") > F.lit(min_speed_mps)),
    )


def high_speed_rule(min_speed_mps: float = config.HIGH_SPEED_MIN_MPS) -> AlertRule:
    """Faster than ``min_speed_mps``, strictly; NaN exceeds every number."""
    return AlertRule(
        HIGH_SPEED,
        f"Aircraft speed is above {min_speed_mps:g} m/s",
        F.col("velocity") > F.lit(min_speed_mps),
    )


def default_rules() -> list[AlertRule]:
    return [low_altitude_rule(), high_speed_rule()]


def raise_alerts(
    parsed: DataFrame, rules: list[AlertRule] | None = None, now: Column | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """One alert row per airborne observation and matching rule.

    All rules are evaluated in one pass over the input: each row builds the
    array of the rules it matches and that array is exploded, so an
    observation matching two rules gives two rows and the source is read once
    (a union of one filter per rule would read it once per rule). A null
    measure fails a rule. No position, country or time is required. ``carry``
    names further columns of ``parsed`` to keep in front.
    """
    rules = rules if rules is not None else default_rules()
    matches = F.array_compact(
        F.array(
            *[
                F.when(r.predicate, F.struct(F.lit(r.alert_type).alias("alert_type"), F.lit(r.message).alias("alert_message")))
                for r in rules
            ]
        )
    )
    return (
        airborne_states(parsed)
        .select("*", F.inline(matches))
        .withColumn("processed_at", run_time(now))
        .select(*carry, *ALERT_COLUMNS)
    )


def alert_counts_by_country(alerts: DataFrame) -> DataFrame:
    """Alerts per country and rule over all history, with the aircraft that raised them."""
    return alerts.groupBy("origin_country", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("icao24").alias("aircraft")
    )


# Alerts of one rule for one aircraft less than this apart belong to one episode.
EPISODE_GAP_SECONDS = 120


def alert_instants(alerts: DataFrame) -> DataFrame:
    """Alerts merged into one row per aircraft, rule and event time.

    Alerts without an event time cannot be placed in a run and are left out.
    Merging runs before the shuffle, so repeated messages cost nothing
    downstream. Peak speed and lowest altitude ignore missing and NaN values.
    """
    return (
        alerts.where(F.col("icao24").isNotNull() & F.col("api_event_time").isNotNull())
        .groupBy("icao24", "alert_type", "api_event_time")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.max(nan_to_null("velocity")).alias("peak_velocity_mps"),
            F.min(nan_to_null("baro_altitude")).alias("lowest_baro_altitude_m"),
        )
    )


def episode_measures() -> list[Column]:
    """The figures of an episode over its alert rows: end, count, peak speed, lowest altitude."""
    return [
        F.max("api_event_time").alias("episode_end"),
        F.count(F.lit(1)).alias("alerts"),
        F.max(nan_to_null("velocity")).alias("peak_velocity_mps"),
        F.min(nan_to_null("baro_altitude")).alias("lowest_baro_altitude_m"),
    ]


def alert_episodes(instants: DataFrame, gap_seconds: float = EPISODE_GAP_SECONDS, block_seconds: int = 3600) -> DataFrame:
    """Consecutive alerts of one aircraft and rule merged into episodes.

    A 15 s poll repeats one event as many alerts; an episode is a run of an
    aircraft's alerts of one rule (``instants`` from :func:`alert_instants`)
    in which each follows the previous one by at most ``gap_seconds``. Each
    episode has its first and last event time, the number of alerts, the peak
    speed and the lowest barometric altitude. ``instants`` is read twice, so a
    costly input is best materialized first.
    """
    sessions = sessionize(instants, ["icao24", "alert_type"], "api_event_time", gap_seconds, block_seconds)
    return sessions.groupBy("icao24", "alert_type", F.col("session_start").alias("episode_start")).agg(
        F.max("api_event_time").alias("episode_end"),
        F.sum("alerts").alias("alerts"),
        F.max("peak_velocity_mps").alias("peak_velocity_mps"),
        F.min("lowest_baro_altitude_m").alias("lowest_baro_altitude_m"),
    )
