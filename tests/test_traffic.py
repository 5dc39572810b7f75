"""Summaries, enrichment and the reports over the newest window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import messages_df, record
from skytrace.operators.parsing import parse_messages, summarizable_states
from skytrace.operators.traffic import country_summary, enrich_summary, minute_windows
from skytrace.plans import dashboard as d
from skytrace.schemas import COUNTRY_SCHEMA


def iso(second: int) -> str:
    return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def summary_of(spark, values):
    return country_summary(summarizable_states(parse_messages(messages_df(spark, values).repartition(3))))


def test_counts_observations_not_aircraft(spark):
    values = [record(api_time_utc=iso(s), velocity=200.0) for s in (0, 15, 30, 45)]
    rows = summary_of(spark, values).collect()
    assert len(rows) == 1 and rows[0].aircraft_count == 4


def test_minute_boundary_opens_new_window(spark):
    values = [record(api_time_utc=iso(59)), record(api_time_utc=iso(60))]
    windows = minute_windows(summarizable_states(parse_messages(messages_df(spark, values)))).collect()
    starts = sorted(r.window_start for r in windows)
    assert starts == [dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 1)]
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=1) for r in windows)


def test_measures_skip_nulls(spark):
    values = [
        record(baro_altitude=1000.0, geo_altitude=None, velocity=100.0),
        record(baro_altitude=None, geo_altitude=None, velocity=300.0),
    ]
    row = summary_of(spark, values).collect()[0]
    assert row.avg_baro_altitude_m == 1000.0 and row.avg_geo_altitude_m is None
    assert row.avg_velocity_mps == 200.0 and row.max_velocity_mps == 300.0 and row.min_baro_altitude_m == 1000.0


def test_enrichment_exact_match_nulls_and_duplicates(spark):
    values = [
        record(icao24="a1", origin_country="Alpha"),
        record(icao24="a2", origin_country="alpha"),
        record(icao24="a3", origin_country="Beta"),
        record(icao24="a4", origin_country="Gamma"),
        record(icao24="a5", origin_country="Nowhere"),
    ]
    dim = spark.createDataFrame(
        [("Alpha", "North", "Cont1"), ("Beta", None, "Cont2"), ("Gamma", "G1", "Cont3"), ("Gamma", "G2", "Cont3")],
        COUNTRY_SCHEMA,
    )
    rows = enrich_summary(summary_of(spark, values), dim).collect()
    got = sorted((r.origin_country, r.region, r.continent) for r in rows)
    assert got == [
        ("Alpha", "North", "Cont1"),
        ("Beta", "Unknown", "Cont2"),
        ("Gamma", "G1", "Cont3"),
        ("Gamma", "G2", "Cont3"),
        ("Nowhere", "Unknown", "Unknown"),
        ("alpha", "Unknown", "Unknown"),
    ]


def test_small_dimension_is_broadcast(spark, scratch_dir):
    spark.createDataFrame([("Alpha", "North", "Cont1")], COUNTRY_SCHEMA).write.parquet(f"{scratch_dir}/countries")
    dim = spark.read.parquet(f"{scratch_dir}/countries")
    plan = enrich_summary(summary_of(spark, [record()]), dim)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_average_speed_is_a_mean_of_means(spark):
    values = [record(icao24=f"x{i}", origin_country="A", velocity=100.0) for i in range(3)]
    values.append(record(icao24="y", origin_country="B", velocity=200.0))
    dim = spark.createDataFrame([], COUNTRY_SCHEMA)
    current = d.current_window(enrich_summary(summary_of(spark, values), dim))
    assert d.kpi_avg_speed(current).first().avg_speed == 150.0
    assert d.kpi_active_aircraft(current).first().active_aircraft == 4
    assert d.kpi_country_count(current).first().country_count == 2


def test_current_window_is_newest_only(spark):
    values = [record(api_time_utc=iso(0), origin_country="Old"), record(api_time_utc=iso(3600), origin_country="New")]
    dim = spark.createDataFrame([], COUNTRY_SCHEMA)
    rows = d.current_window(enrich_summary(summary_of(spark, values), dim)).collect()
    assert [r.origin_country for r in rows] == ["New"]


def test_empty_input_gives_zero_figures(spark):
    dim = spark.createDataFrame([], COUNTRY_SCHEMA)
    current = d.current_window(enrich_summary(summary_of(spark, [record(on_ground=True)]), dim))
    assert current.count() == 0
    assert d.kpi_active_aircraft(current).first()[0] == 0
    assert d.kpi_country_count(current).first()[0] == 0
    assert d.kpi_avg_speed(current).first()[0] == 0.0
    empty_positions = spark.createDataFrame([], "velocity double, on_ground boolean")
    assert d.kpi_fastest_speed(empty_positions).first()[0] == 0.0
    assert d.kpi_airborne_count(empty_positions).first()[0] == 0
    assert d.kpi_position_count(empty_positions).first()[0] == 0


def test_ties_give_the_same_twelve_every_time(spark):
    values = [record(icao24=f"t{i:02d}", origin_country=f"C{i:02d}") for i in range(13)]
    dim = spark.createDataFrame([], COUNTRY_SCHEMA)
    current = d.current_window(enrich_summary(summary_of(spark, values), dim))
    top = [r.origin_country for r in d.top_countries_by_count(current).collect()]
    assert top == [f"C{i:02d}" for i in range(12)]


def test_speed_label_and_marker_size(spark):
    df = spark.createDataFrame([(None,), (0.25,), (400.0,), (0.35,)], "velocity double")
    rows = df.select(d.speed_label("velocity").alias("l"), d.marker_size("velocity").alias("s")).collect()
    assert [r.l for r in rows] == ["0.0 m/s", "0.2 m/s", "400.0 m/s", "0.4 m/s"]
    assert [r.s for r in rows] == [10.0, 10.0, 350.0, 10.0]


def test_conform_turns_nan_into_null(spark):
    df = spark.createDataFrame([(float("nan"), "2026-03-02 00:00:00")], "velocity double, api_event_time string")
    row = d.conform(df, d.ALERT_SCHEMA).first()
    assert row.velocity is None and row.api_event_time == dt.datetime(2026, 3, 2) and row.alert_type is None


def test_nulls_last_in_speed_ranking(spark):
    values = [
        record(icao24="n1", origin_country="A", velocity=None),
        record(icao24="n2", origin_country="B", velocity=10.0),
    ]
    dim = spark.createDataFrame([], COUNTRY_SCHEMA)
    current = d.current_window(enrich_summary(summary_of(spark, values), dim))
    assert [r.origin_country for r in d.top_countries_by_speed(current).collect()] == ["B", "A"]
    assert [r.origin_country for r in d.top_countries_by_altitude(current.withColumn("avg_baro_altitude_m", F.lit(None).cast("double"))).collect()] == []
