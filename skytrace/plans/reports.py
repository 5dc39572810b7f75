"""Dashboard and SQL reports over a table folder's message log.

The summary behind the current-window reports is computed from the whole
log once and checkpointed (it has one row per minute and country, far fewer
than the log), so the newest-window subquery and the report read the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import dashboard as d
from .catalog import (
    FASTEST_POSITIONS_SQL,
    RECENT_ALERTS_SQL,
    RECENT_COUNTRIES_SQL,
    RECENT_POSITIONS_SQL,
    TOP_COUNTRIES_SQL,
    TOP_ENRICHED_SQL,
    run_report,
)
from .common import log_alerts, log_enriched_summary, log_positions, log_summary, materialize


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return d.current_window(materialize(log_enriched_summary(spark, folder)))


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return d.conform_positions(log_positions(spark, folder))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return d.conform_alerts(log_alerts(spark, folder))


def conform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return d.conform_summary(log_enriched_summary(spark, folder))


def conform_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _alerts(spark, folder)


def conform_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _positions(spark, folder)


def current_window(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def kpi_active_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_active_aircraft(_current(spark, folder))


def kpi_country_count(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_country_count(_current(spark, folder))


def kpi_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_avg_speed(_current(spark, folder))


def kpi_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_alert_count(log_alerts(spark, folder))


def kpi_position_count(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_position_count(log_positions(spark, folder))


def kpi_fastest_speed(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_fastest_speed(log_positions(spark, folder))


def kpi_airborne_count(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_airborne_count(log_positions(spark, folder))


def continent_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.continent_totals(_current(spark, folder))


def continent_trend(spark: SparkSession, folder: str) -> DataFrame:
    return d.continent_trend(d.conform_summary(log_enriched_summary(spark, folder)))


def top_countries_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return d.top_countries_by_count(_current(spark, folder))


def top_countries_by_speed(spark: SparkSession, folder: str) -> DataFrame:
    return d.top_countries_by_speed(_current(spark, folder))


def top_countries_by_altitude(spark: SparkSession, folder: str) -> DataFrame:
    return d.top_countries_by_altitude(_current(spark, folder))


def country_table(spark: SparkSession, folder: str) -> DataFrame:
    return d.country_table(_current(spark, folder))


def fastest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return d.fastest_positions(_positions(spark, folder))


def lowest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return d.lowest_positions(_positions(spark, folder))


def position_table(spark: SparkSession, folder: str) -> DataFrame:
    return d.position_table(_positions(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return d.recent_alerts(_alerts(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return d.map_points(_positions(spark, folder))


def sql_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(spark, TOP_COUNTRIES_SQL, aircraft_country_summary=log_summary(spark, folder))


def sql_top_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(spark, TOP_ENRICHED_SQL, aircraft_country_summary_enriched=log_enriched_summary(spark, folder))


def sql_fastest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(spark, FASTEST_POSITIONS_SQL, latest_aircraft_states=log_positions(spark, folder))


def sql_recent_countries(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(
        spark, RECENT_COUNTRIES_SQL, aircraft_country_summary_enriched=log_enriched_summary(spark, folder)
    )


def sql_recent_positions(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(spark, RECENT_POSITIONS_SQL, latest_aircraft_states=log_positions(spark, folder))


def sql_recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(spark, RECENT_ALERTS_SQL, aircraft_alerts=log_alerts(spark, folder))
