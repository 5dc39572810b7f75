"""The dashboard's figures, rankings and tables, as lazy DataFrames.

Every function takes the output tables of the jobs (summary, alerts,
position log) as DataFrames, so a caller can narrow them (say, to one day)
before anything runs. Nothing is collected: a ranking is a sort with a limit,
which Spark runs as a per-partition top-k followed by one small merge.

Orderings are made total: after the ranking key, every output column breaks
ties in order, ascending with nulls last, so the same rows come back on
every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions import marker_size, nan_to_null, speed_label
from ..schemas import ALERT_SCHEMA, ENRICHED_SUMMARY_SCHEMA, POSITION_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce each column to its declared type leniently; NaN doubles become null.

    A value that is not valid for its type becomes null instead of failing
    the read. Columns absent from ``df`` come back as nulls.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        c = c.try_cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def conform_summary(summary: DataFrame) -> DataFrame:
    """The enriched summary as the reports read it."""
    return conform(summary, ENRICHED_SUMMARY_SCHEMA)


def conform_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as the reports read them."""
    return conform(alerts, ALERT_SCHEMA)


def conform_positions(positions: DataFrame) -> DataFrame:
    """The position log as the reports read it, plus a display name.

    ``display_callsign`` is the callsign, or the address when the callsign is
    null; an empty callsign stays empty.
    """
    return conform(positions, POSITION_SCHEMA).withColumn(
        "display_callsign", F.coalesce(F.col("callsign"), F.col("icao24"))
    )


def total_order(df: DataFrame, keys: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, then by every column of ``columns`` ascending with nulls last."""
    return df.select(*columns).orderBy(*keys, *[F.asc_nulls_last(c) for c in columns])


def current_window(summary: DataFrame) -> DataFrame:
    """Every summary row of the newest minute window; no rows for an empty summary.

    The newest start is an uncorrelated scalar subquery over the same table.
    Pass a materialised summary (a written table or a checkpoint), so that
    the subquery reads that instead of recomputing the summary.
    """
    newest = summary.select(F.max("window_start")).scalar()
    return conform_summary(summary.where(F.col("window_start") == newest))


# Headline figures. Each returns one row, with zero in place of a missing value.


def kpi_active_aircraft(current: DataFrame) -> DataFrame:
    return current.agg(F.coalesce(F.sum("aircraft_count"), F.lit(0)).cast("long").alias("active_aircraft"))


def kpi_country_count(current: DataFrame) -> DataFrame:
    return current.agg(F.countDistinct("origin_country").cast("long").alias("country_count"))


def kpi_avg_speed(current: DataFrame) -> DataFrame:
    """The plain mean of the per-country mean speeds: each country row weighs the same."""
    return current.agg(F.coalesce(F.avg(nan_to_null("avg_velocity_mps")), F.lit(0.0)).alias("avg_speed"))


def kpi_alert_count(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))


def kpi_position_count(positions: DataFrame) -> DataFrame:
    return positions.agg(F.count(F.lit(1)).alias("position_count"))


def kpi_fastest_speed(positions: DataFrame) -> DataFrame:
    return positions.agg(F.coalesce(F.max(nan_to_null("velocity")), F.lit(0.0)).alias("fastest_speed"))


def kpi_airborne_count(positions: DataFrame) -> DataFrame:
    return positions.agg(
        F.count_if(F.col("on_ground").eqNullSafe(F.lit(False))).cast("long").alias("airborne_count")
    )


# Rankings and tables over the newest window.


def continent_totals(current: DataFrame) -> DataFrame:
    totals = current.groupBy("continent").agg(F.sum("aircraft_count").cast("long").alias("aircraft_count"))
    return total_order(totals, [F.desc("aircraft_count")], ["continent", "aircraft_count"])


def continent_trend(summary: DataFrame) -> DataFrame:
    trend = (
        summary.where(F.col("window_start").isNotNull())
        .groupBy("window_start", "continent")
        .agg(F.sum("aircraft_count").cast("long").alias("aircraft_count"))
    )
    return total_order(trend, [F.asc("window_start")], ["window_start", "continent", "aircraft_count"])


def top_countries_by_count(current: DataFrame, n: int = config.TOP_COUNTRIES) -> DataFrame:
    return total_order(
        current, [F.desc("aircraft_count")], ["origin_country", "region", "continent", "aircraft_count"]
    ).limit(n)


def top_countries_by_speed(current: DataFrame, n: int = config.TOP_COUNTRIES) -> DataFrame:
    return total_order(
        current, [F.desc_nulls_last("avg_velocity_mps")], ["origin_country", "region", "continent", "avg_velocity_mps"]
    ).limit(n)


def top_countries_by_altitude(current: DataFrame, n: int = config.TOP_COUNTRIES) -> DataFrame:
    return total_order(
        current.where(F.col("avg_baro_altitude_m").isNotNull()),
        [F.desc("avg_baro_altitude_m")],
        ["origin_country", "region", "continent", "avg_baro_altitude_m"],
    ).limit(n)


def country_table(current: DataFrame) -> DataFrame:
    return total_order(
        current,
        [F.desc("aircraft_count")],
        [
            "origin_country",
            "region",
            "continent",
            "aircraft_count",
            "avg_baro_altitude_m",
            "avg_velocity_mps",
            "max_velocity_mps",
        ],
    )


# Rankings and tables over the whole position log and all alerts.


def fastest_positions(positions: DataFrame, n: int = config.TOP_POSITIONS) -> DataFrame:
    return total_order(
        positions,
        [F.desc_nulls_last("velocity")],
        ["callsign", "origin_country", "velocity", "baro_altitude", "latitude", "longitude", "last_contact_time"],
    ).limit(n)


def lowest_positions(positions: DataFrame, n: int = config.TOP_POSITIONS) -> DataFrame:
    return total_order(
        positions.where(F.col("baro_altitude").isNotNull()),
        [F.asc("baro_altitude")],
        ["callsign", "origin_country", "baro_altitude", "velocity", "vertical_rate", "last_contact_time"],
    ).limit(n)


def position_table(positions: DataFrame) -> DataFrame:
    """The whole log, newest contact first: a range-partitioned global sort."""
    return total_order(
        positions,
        [F.desc_nulls_last("last_contact_time")],
        [
            "icao24",
            "callsign",
            "origin_country",
            "latitude",
            "longitude",
            "baro_altitude",
            "geo_altitude",
            "velocity",
            "true_track",
            "vertical_rate",
            "on_ground",
            "last_contact_time",
        ],
    )


def recent_alerts(alerts: DataFrame, n: int = config.RECENT_ALERTS) -> DataFrame:
    return total_order(
        alerts,
        [F.desc_nulls_last("api_event_time")],
        ["alert_type", "callsign", "origin_country", "baro_altitude", "velocity", "api_event_time"],
    ).limit(n)


def map_points(positions: DataFrame) -> DataFrame:
    """Positions with both coordinates, a speed label and a marker size.

    ``positions`` is the conformed log (see :func:`conform_positions`).
    """
    return positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "display_callsign",
        "origin_country",
        "baro_altitude",
        "velocity",
        "latitude",
        "longitude",
        speed_label("velocity").alias("speed_label"),
        marker_size("velocity").alias("map_size"),
    )
