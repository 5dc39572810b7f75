"""Per-minute, per-country airborne traffic and its country enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import run_time
from ..functions.geo import grid_cell
from ..schemas import ENRICHED_SUMMARY_COLUMNS, SUMMARY_COLUMNS, SUMMARY_PARTIALS_COLUMNS


def minute_windows(states: DataFrame, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Each state with its tumbling window ``[window_start, window_end)`` of event time.

    A time exactly on a boundary opens the new window.
    """
    return states.withColumn("w", F.window("api_event_time", duration)).select(
        "kafka_key",
        "icao24",
        "origin_country",
        "api_event_time",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def _summary_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("aircraft_count"),
        F.avg("baro_altitude").alias("avg_baro_altitude_m"),
        F.avg("geo_altitude").alias("avg_geo_altitude_m"),
        F.avg("velocity").alias("avg_velocity_mps"),
        F.max("velocity").alias("max_velocity_mps"),
        F.min("baro_altitude").alias("min_baro_altitude_m"),
    ]


def country_summary(
    states: DataFrame, now: Column | None = None, duration: str = config.WINDOW_DURATION
) -> DataFrame:
    """Observations and altitude/speed figures per minute window and country.

    ``states`` must already be summarizable. ``aircraft_count`` counts
    observations, not aircraft. Each measure skips its own nulls and is null
    when all are null; NaN is the greatest value and makes a mean NaN.
    Partial aggregation runs before the shuffle, so a country holding a third
    of the traffic costs one row per partition and window.
    """
    return (
        states.groupBy(F.window("api_event_time", duration).alias("w"), F.col("origin_country"))
        .agg(*_summary_measures())
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "origin_country",
            "aircraft_count",
            "avg_baro_altitude_m",
            "avg_geo_altitude_m",
            "avg_velocity_mps",
            "max_velocity_mps",
            "min_baro_altitude_m",
            run_time(now).alias("processed_at"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def enrich_summary(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each summary row with the region and continent of its country.

    The match is exact. A country listed n times gives n rows; a missing
    country or a null value gives ``Unknown``. Spark broadcasts the dimension if
    its size in bytes allows it.
    """
    dim = dimension.select(
        F.col("country").alias("dim_country"),
        F.col("region").alias("dim_region"),
        F.col("continent").alias("dim_continent"),
    )
    joined = summary.join(dim, summary["origin_country"] == dim["dim_country"], "left")
    return joined.withColumns(
        {
            "region": F.coalesce(F.col("dim_region"), F.lit(config.UNKNOWN_PLACE)),
            "continent": F.coalesce(F.col("dim_continent"), F.lit(config.UNKNOWN_PLACE)),
        }
    ).select(*ENRICHED_SUMMARY_COLUMNS)


def distinct_aircraft_per_window(windowed: DataFrame) -> DataFrame:
    """Per window and country: observations next to the number of distinct aircraft."""
    return windowed.groupBy("window_start", "window_end", "origin_country").agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("icao24").alias("distinct_aircraft"),
    )


def approx_distinct_aircraft(windowed: DataFrame, relative_sd: float = 0.03) -> DataFrame:
    """Per window and country: a HyperLogLog++ estimate of distinct aircraft.

    Its state is a fixed-size sketch per group, merged after the shuffle, so
    memory does not grow with the number of aircraft.
    """
    return windowed.groupBy("window_start", "origin_country").agg(
        F.approx_count_distinct("icao24", relative_sd).alias("approx_aircraft")
    )


_PARTIAL_MEASURES = ("baro_altitude", "geo_altitude", "velocity")


def summary_partials(states: DataFrame, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """Per window and country, the sums and counts behind each summary mean.

    Unlike means, sums, counts, maxima and minima merge exactly into longer
    windows, so hourly and daily rollups are built from these rows rather than
    from the per-minute means.
    """
    return states.groupBy(F.window("api_event_time", duration).alias("w"), F.col("origin_country")).agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.sum(m).alias(f"sum_{m}") for m in _PARTIAL_MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in _PARTIAL_MEASURES],
        F.max("velocity").alias("max_velocity_mps"),
        F.min("baro_altitude").alias("min_baro_altitude_m"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").select(
        *SUMMARY_PARTIALS_COLUMNS
    )


def rollup_summary(partials: DataFrame, duration: str, grain: str) -> DataFrame:
    """Merge summary partials into windows of ``duration`` (a multiple of theirs) labelled ``grain``.

    Means are total sums over total non-null counts, so a minute with few
    observations weighs as little in the hour as its observations do.
    """
    merged = partials.groupBy(F.window("window_start", duration).alias("w"), F.col("origin_country")).agg(
        F.sum("observations").alias("observations"),
        *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in _PARTIAL_MEASURES],
        *[F.sum(f"n_{m}").alias(f"n_{m}") for m in _PARTIAL_MEASURES],
        F.max("max_velocity_mps").alias("max_velocity_mps"),
        F.min("min_baro_altitude_m").alias("min_baro_altitude_m"),
    )
    return merged.select(
        F.lit(grain).alias("grain"),
        F.col("w.start").alias("period_start"),
        F.col("w.end").alias("period_end"),
        "origin_country",
        "observations",
        (F.col("sum_baro_altitude") / F.col("n_baro_altitude")).alias("avg_baro_altitude_m"),
        (F.col("sum_geo_altitude") / F.col("n_geo_altitude")).alias("avg_geo_altitude_m"),
        (F.col("sum_velocity") / F.col("n_velocity")).alias("avg_velocity_mps"),
        "max_velocity_mps",
        "min_baro_altitude_m",
    )


def hourly_and_daily_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly and daily country rollups merged from summary partials.

    ``partials`` may hold several rows for one minute and country (one per
    micro-batch that saw it); they add up exactly.
    """
    return rollup_summary(partials, "1 hour", "hour").unionByName(rollup_summary(partials, "1 day", "day"))


def hourly_and_daily_rollup(states: DataFrame) -> DataFrame:
    """Hourly and daily country rollups, both merged from one set of per-minute partials."""
    return hourly_and_daily_from_partials(summary_partials(states))


def grid_density(
    positioned: DataFrame, cell_degrees: float = 1.0, duration: str = config.WINDOW_DURATION
) -> DataFrame:
    """Observations and distinct aircraft per latitude/longitude cell and time window.

    A cell is named by its south-west corner. The distinct count is exact:
    Spark first groups by (window, cell, aircraft), partially before the
    shuffle, so a crowded cell spreads over many tasks before its aircraft
    are counted.
    """
    return positioned.groupBy(
        F.window("api_event_time", duration).alias("w"),
        grid_cell("latitude", cell_degrees).alias("cell_latitude"),
        grid_cell("longitude", cell_degrees).alias("cell_longitude"),
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("icao24").alias("distinct_aircraft"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "cell_latitude",
        "cell_longitude",
        "observations",
        "distinct_aircraft",
    )
