"""Traffic and alerts by operator and aircraft type, from the registry entry in force at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import event_date, run_time
from .alerts import high_speed_rule, low_altitude_rule


def aircraft_key(address: str) -> Column:
    """An aircraft address without spaces at either end, in lower case."""
    return F.lower(F.trim(F.col(address)))


def registry_periods(registry: DataFrame) -> DataFrame:
    """One row per aircraft and period: who operates it, from when and until when.

    An entry holds until the aircraft's next one begins. Of two entries that
    begin together, the one with the greater ``entry_id`` holds.
    """
    entries = registry.groupBy(aircraft_key("icao24").alias("aircraft"), "valid_from").agg(
        F.max_by("operator", "entry_id").alias("operator"), F.max_by("aircraft_type", "entry_id").alias("aircraft_type")
    )
    following = F.lead("valid_from").over(Window.partitionBy("aircraft").orderBy("valid_from"))
    return entries.withColumn("valid_until", following)


def with_fleet(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Each observation with ``aircraft``, ``operator`` and ``aircraft_type``.

    The latter two are ``Unknown`` where the entry in force has none, or where no
    entry is in force at the observation's event time.
    """
    periods = registry_periods(registry).withColumnRenamed("aircraft", "registered")
    observed = observations.withColumn("aircraft", aircraft_key("icao24"))
    in_force = (
        (F.col("aircraft") == F.col("registered"))
        & (F.col("valid_from") <= F.col("api_event_time"))
        & (F.col("valid_until").isNull() | (F.col("api_event_time") < F.col("valid_until")))
    )
    unknown = F.lit(config.UNKNOWN_PLACE)
    return (
        observed.join(periods, in_force, "left")
        .withColumns({c: F.coalesce(F.col(c), unknown) for c in ("operator", "aircraft_type")})
        .drop("registered", "valid_from", "valid_until")
    )


def fleet_summary(states: DataFrame, registry: DataFrame, now: Column | None = None) -> DataFrame:
    """Observations, aircraft and speeds per minute window, operator and aircraft type.

    ``states`` must already be summarizable.
    """
    return (
        with_fleet(states, registry)
        .groupBy(F.window("api_event_time", config.WINDOW_DURATION).alias("w"), "operator", "aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.countDistinct("aircraft").alias("aircraft"),
            F.avg("baro_altitude").alias("avg_baro_altitude_m"),
            F.avg("velocity").alias("avg_velocity_mps"),
            F.max("velocity").alias("max_velocity_mps"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "operator",
            "aircraft_type",
            "observations",
            "aircraft",
            "avg_baro_altitude_m",
            "avg_velocity_mps",
            "max_velocity_mps",
            run_time(now).alias("processed_at"),
        )
    )


def fleet_alerts(airborne: DataFrame, registry: DataFrame) -> DataFrame:
    """Alerts per operator and aircraft type, set against the airborne observations of the same fleet."""
    low, high = low_altitude_rule().predicate, high_speed_rule().predicate
    counted = (
        with_fleet(airborne, registry)
        .groupBy("operator", "aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(low).alias("low_altitude_alerts"),
            F.count_if(high).alias("high_speed_alerts"),
            F.countDistinct(F.when(low | high, F.col("aircraft"))).alias("aircraft_alerted"),
        )
    )
    alerts = F.col("low_altitude_alerts") + F.col("high_speed_alerts")
    return counted.withColumn("alerts_per_1000", 1000.0 * alerts / F.col("observations"))


def fleet_utilisation(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC date, operator and aircraft type: flights, aircraft, hours in the air and distance flown.

    A flight belongs to the date and the fleet of its start as a whole.
    """
    return (
        with_fleet(flights.withColumn("api_event_time", F.col("flight_start")), registry)
        .groupBy(event_date("flight_start").alias("flight_date"), "operator", "aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.countDistinct("aircraft").alias("aircraft"),
            (F.sum("duration_seconds") / 3600).alias("flight_hours"),
            (F.sum("distance_m") / 1000).alias("distance_km"),
        )
    )
