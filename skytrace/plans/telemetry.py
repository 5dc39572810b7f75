"""Batch plans over the message log of a table folder.

Each function takes a session and a folder holding ``state_messages`` (and
``country_regions`` where needed) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as alert_ops
from ..operators.parsing import (
    airborne_states as airborne,
    identified_states,
    parsed_columns,
    quarantined_messages as quarantine,
    summarizable_states as summarizable,
)
from ..functions.geo import EARTH_RADIUS_KM
from ..operators.drift import schema_drift
from ..operators.feed import delay_counts, feed_health, first_messages
from ..operators.fleets import fleet_alerts, fleet_utilisation
from ..operators.flights import FLIGHT_GAP_SECONDS, flight_instants, ground_changes
from ..operators.flights import flight_segments as segments
from ..operators.flights import positioned_airborne
from ..operators.quality import duplicate_messages as duplicates
from ..operators.quality import late_observations as late
from ..operators.quality import unmatched_countries as unmatched
from ..operators.traffic import approx_distinct_aircraft as approx_distinct
from ..operators.traffic import distinct_aircraft_per_window as distinct_per_window
from ..operators.traffic import grid_density, hourly_and_daily_rollup
from ..operators.traffic import minute_windows as windows
from ..operators.routes import route_traffic
from ..operators.separation import SPHERE_RADIUS_M
from ..operators.sessions import sessionize
from ..operators.tracks import implausible_positions as implausible
from ..operators.tracks import simplified_tracks
from ..sources.dimension import read_country_dimension
from ..sources.messages import read_message_log
from ..sources.registry import read_registry
from .common import log_alerts, materialize, parsed_log


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a typed state row, unparseable ones included (as nulls)."""
    return parsed_columns(parsed_log(spark, folder))


def identified(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages with an aircraft address: what the console job prints."""
    return parsed_columns(identified_states(parsed_log(spark, folder)))


def airborne_states(spark: SparkSession, folder: str) -> DataFrame:
    """Identified states whose ground flag is exactly false."""
    return parsed_columns(airborne(parsed_log(spark, folder)))


def summarizable_states(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne states with a country and an event time."""
    return parsed_columns(summarizable(parsed_log(spark, folder)))


def minute_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each summarizable state with its one-minute window."""
    return windows(summarizable(parsed_log(spark, folder)))


def distinct_aircraft_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and exact distinct aircraft per minute and country."""
    return distinct_per_window(windows(summarizable(parsed_log(spark, folder))))


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct aircraft per minute and country."""
    return approx_distinct(windows(summarizable(parsed_log(spark, folder))))


def low_altitude_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the low-altitude rule alone."""
    return alert_ops.raise_alerts(parsed_log(spark, folder), [alert_ops.low_altitude_rule()])


def high_speed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the high-speed rule alone."""
    return alert_ops.raise_alerts(parsed_log(spark, folder), [alert_ops.high_speed_rule()])


def alert_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and alerting aircraft per country and rule, over all history."""
    return alert_ops.alert_counts_by_country(log_alerts(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published more than once with byte-identical values."""
    return duplicates(read_message_log(spark, folder))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the stream jobs would drop, with the reason (batch form)."""
    return quarantine(read_message_log(spark, folder))


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarizable observations more than two minutes behind the newest event time seen before them.

    The offset range comes from the log's offset column alone. The narrow
    observation table is checkpointed, so the log is parsed once although
    the running maximum reads the observations twice.
    """
    log = read_message_log(spark, folder)
    bounds = log.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    offset_bounds = (bounds[0], bounds[1]) if bounds[0] is not None else (0, 0)
    observations = summarizable(parsed_log(spark, folder, carry=("msg_offset",))).select(
        "msg_offset", "icao24", "origin_country", "api_event_time"
    )
    return late(materialize(observations), offset_bounds)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's consecutive alerts of one rule merged into episodes.

    The merged alert instants are checkpointed so the log is parsed once.
    """
    return alert_ops.alert_episodes(materialize(alert_ops.alert_instants(log_alerts(spark, folder))))


def flight_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's airborne observations split into flights at gaps over ten minutes.

    The merged instants are checkpointed so the log is parsed once.
    """
    observations = positioned_airborne(parsed_log(spark, folder, carry=("msg_offset",)))
    return segments(materialize(flight_instants(observations)))


def country_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and daily per-country traffic, merged exactly from per-minute sums and counts."""
    return hourly_and_daily_rollup(summarizable(parsed_log(spark, folder)))


def airspace_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and distinct aircraft per one-degree cell and minute."""
    return grid_density(positioned_airborne(parsed_log(spark, folder)))


def airborne_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne observations with a position and a time of last contact."""
    return (
        parsed_log(spark, folder, carry=("msg_offset",))
        .where("icao24 != '' and on_ground = false and last_contact_time is not null")
        .where("latitude between -90 and 90 and longitude between -180 and 180")
    )


def flight_segments_by_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Flights split at gaps in last-contact time, so that a stale contact repeated by later polls prolongs none."""
    contacts = airborne_contacts(spark, folder).withColumn("api_event_time", F.col("last_contact_time"))
    flights = segments(materialize(flight_instants(contacts)))
    return flights.select(
        "icao24",
        "flight_start",
        "flight_end",
        F.col("duration_s").alias("duration_seconds"),
        "observations",
        (F.col("distance_km") * (SPHERE_RADIUS_M / EARTH_RADIUS_KM)).alias("distance_m"),
        F.col("top_baro_altitude_m").alias("max_baro_altitude_m"),
    )


def map_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Flights as lines for a map: the points that keep each line within 100 m of the full track."""
    instants = (
        airborne_contacts(spark, folder)
        .groupBy("icao24", F.col("last_contact_time").alias("contact_time"))
        .agg(*[F.min_by(c, "msg_offset").alias(c) for c in ("latitude", "longitude", "baro_altitude")])
    )
    flights = sessionize(materialize(instants), ["icao24"], "contact_time", FLIGHT_GAP_SECONDS)
    return simplified_tracks(flights.withColumnRenamed("session_start", "flight_start"))


def implausible_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that their aircraft cannot have reached from its latest plausible one."""
    observations = parsed_log(spark, folder, carry=("msg_offset",)).where(
        "icao24 != '' and time_position is not null and latitude between -90 and 90 and longitude between -180 and 180"
    )
    return implausible(observations)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that the messages carry, next to the record that the jobs read."""
    return schema_drift(read_message_log(spark, folder))


def ground_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with an event time that say whether the aircraft is on the ground."""
    return parsed_log(spark, folder, carry=("msg_offset",)).where(
        "icao24 != '' and api_event_time is not null and on_ground is not null"
    )


def takeoffs_and_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Every moment at which an aircraft's reported ground status changes."""
    return ground_changes(ground_observations(spark, folder))


def route_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights between the airfields that take-offs and landings reveal."""
    return route_traffic(materialize(ground_changes(ground_observations(spark, folder), with_offset=True)))


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, unusable messages, copies and delivery delay of the feed by the hour."""
    log = read_message_log(spark, folder)
    return feed_health(materialize(delay_counts(log)), first_messages(log))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries whose traffic the enrichment leaves Unknown."""
    return unmatched(summarizable(parsed_log(spark, folder)), read_country_dimension(spark, folder))


def fleet_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts by operator and aircraft type over all history."""
    return fleet_alerts(airborne(parsed_log(spark, folder)), read_registry(spark, folder))


def fleet_utilisation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, aircraft, hours in the air and distance of every fleet by day."""
    return fleet_utilisation(flight_segments_by_contact(spark, folder), read_registry(spark, folder))
