"""Stream jobs equal their batch forms; a restart or a retried batch adds no rows."""

from __future__ import annotations

import datetime as dt
import os

from conftest import messages_df, record
from pyspark.sql import functions as F
from skytrace.operators.alerts import raise_alerts
from skytrace.operators.parsing import parse_messages, summarizable_states
from skytrace.operators.traffic import country_summary, hourly_and_daily_from_partials, hourly_and_daily_rollup
from skytrace.plans import streams, telemetry
from skytrace.schemas import (
    ALERT_EPISODE_SCHEMA,
    ALERT_SCHEMA,
    LATEST_STATE_SCHEMA,
    POSITION_SCHEMA,
    SUMMARY_PARTIALS_SCHEMA,
    SUMMARY_SCHEMA,
)
from skytrace.sources.messages import stream_message_folder
from skytrace.sources.results import read_result_table
from skytrace.streaming import jobs
from skytrace.streaming.sinks import aggregate_and_write, latest_version


def _iso(seconds: int) -> str:
    return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def _traffic(n: int, start: int = 0) -> list[dict]:
    """Made-up observations: three aircraft in two countries over a few minutes."""
    rows = []
    for i in range(start, start + n):
        rows.append(
            record(
                icao24=f"a0000{i % 3}",
                origin_country="Testland" if i % 3 else "Otherland",
                api_time_utc=_iso(i * 20),
                baro_altitude=300.0 + 100 * (i % 7),
                velocity=80.0 + 60 * (i % 5),
                on_ground=None if i % 11 == 5 else False,
            )
        )
    return rows


def _land(spark, folder, values, start_offset):
    messages_df(spark, values, start_offset).coalesce(1).write.mode("append").parquet(folder)


def _landed_log(spark, scratch_dir, chunks=4, per_chunk=12):
    folder = f"{scratch_dir}/messages"
    values = _traffic(chunks * per_chunk)
    for c in range(chunks):
        _land(spark, folder, values[c * per_chunk : (c + 1) * per_chunk], c * per_chunk)
    return folder


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_summary_batches_add_up_to_the_batch_summary(spark, scratch_dir):
    folder = _landed_log(spark, scratch_dir)
    out, chk = f"{scratch_dir}/summary", f"{scratch_dir}/summary_chk"
    stream = stream_message_folder(spark, folder, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_country_summary_job(stream, out, chk, available_now=True))
    written = read_result_table(spark, out, SUMMARY_SCHEMA, partitions=("batch_id",))
    assert written.select("batch_id").distinct().count() == 4

    merged = written.groupBy("window_start", "origin_country").agg(F.sum("aircraft_count").alias("n"))
    batch = country_summary(summarizable_states(parse_messages(spark.read.parquet(folder))))
    expected = batch.select("window_start", "origin_country", F.col("aircraft_count").alias("n"))
    assert _sorted(merged.collect()) == _sorted(expected.collect())


def test_restart_reads_only_new_files(spark, scratch_dir):
    folder = _landed_log(spark, scratch_dir, chunks=2)
    out, chk = f"{scratch_dir}/positions", f"{scratch_dir}/positions_chk"
    jobs.run_to_end(jobs.start_position_log_job(stream_message_folder(spark, folder), out, chk, available_now=True))
    first = read_result_table(spark, out, POSITION_SCHEMA).count()
    assert first == 24

    _land(spark, folder, _traffic(12, start=24), 24)
    jobs.run_to_end(jobs.start_position_log_job(stream_message_folder(spark, folder), out, chk, available_now=True))
    rows = read_result_table(spark, out, POSITION_SCHEMA)
    assert rows.count() == 36
    assert rows.select("icao24", "api_event_time").distinct().count() == 36


def test_retried_batch_replaces_its_first_attempt(spark, scratch_dir):
    out = f"{scratch_dir}/retry"
    batch = messages_df(spark, _traffic(9))
    handle = aggregate_and_write(lambda b: country_summary(summarizable_states(parse_messages(b))), out)
    handle(batch, 0)
    handle(batch, 0)
    handle(messages_df(spark, []), 1)
    written = read_result_table(spark, out, SUMMARY_SCHEMA, partitions=("batch_id",))
    # Nine observations, one of them with an unknown ground flag.
    assert written.agg(F.sum("aircraft_count")).first()[0] == 8
    assert [r.batch_id for r in written.select("batch_id").distinct().collect()] == [0]


def test_alerts_stream_equals_batch(spark, scratch_dir):
    folder = _landed_log(spark, scratch_dir)
    out, chk = f"{scratch_dir}/alerts", f"{scratch_dir}/alerts_chk"
    jobs.run_to_end(
        jobs.start_alerts_job(stream_message_folder(spark, folder, max_files_per_trigger=2), out, chk, True)
    )
    streamed = read_result_table(spark, out, ALERT_SCHEMA).drop("processed_at")
    batch = raise_alerts(parse_messages(spark.read.parquet(folder))).drop("processed_at")
    assert streamed.count() > 0
    assert _sorted(streamed.collect()) == _sorted(batch.select(*streamed.columns).collect())


def test_latest_state_keeps_the_newest_event_across_batches(spark, scratch_dir):
    folder = f"{scratch_dir}/messages"
    out, chk = f"{scratch_dir}/latest", f"{scratch_dir}/latest_chk"
    # Made-up observations: the second file brings a newer and an older (late) event for a00001.
    files = [
        [record(icao24="a00001", api_time_utc=_iso(60), latitude=1.0),
         record(icao24="a00002", api_time_utc=_iso(30), latitude=2.0)],
        [record(icao24="a00001", api_time_utc=_iso(120), latitude=3.0),
         record(icao24="a00001", api_time_utc=_iso(10), latitude=4.0),
         record(icao24="a00002", api_time_utc=_iso(30), latitude=5.0)],
    ]
    offset = 0
    for values in files:
        _land(spark, folder, values, offset)
        offset += len(values)
        jobs.run_to_end(jobs.start_latest_state_job(stream_message_folder(spark, folder), out, chk, available_now=True))
    table = latest_version(read_result_table(spark, out, LATEST_STATE_SCHEMA, partitions=("version",)))
    latest = {r.icao24: r.latitude for r in table.collect()}
    # a00002 ties on event time; the later offset wins.
    assert latest == {"a00001": 3.0, "a00002": 5.0}


def test_watermark_drops_observations_behind_it(spark, scratch_dir):
    folder = f"{scratch_dir}/messages"
    out, chk = f"{scratch_dir}/wm", f"{scratch_dir}/wm_chk"
    # Made-up observations, landed and drained one file at a time so their order is fixed:
    # minute 0; minute 10 moves the watermark to minute 8; a late minute-1 row is dropped;
    # a row an hour later closes minute 10. State carries over each restart.
    arrivals = [("a00001", 5), ("a00001", 600), ("a00002", 65), ("a00003", 3600)]
    for offset, (icao24, seconds) in enumerate(arrivals):
        _land(spark, folder, [record(icao24=icao24, api_time_utc=_iso(seconds))], offset)
        stream = stream_message_folder(spark, folder)
        jobs.run_to_end(jobs.start_watermarked_summary_job(stream, out, chk, available_now=True))
    rows = read_result_table(spark, out, SUMMARY_SCHEMA).collect()
    minutes = sorted((r.window_start.hour, r.window_start.minute, r.aircraft_count) for r in rows)
    assert minutes == [(0, 0, 1), (0, 10, 1)]


def test_rollup_of_batch_partials_equals_the_batch_rollup(spark, scratch_dir):
    # Ten observations 20 s apart per file: file boundaries fall inside minutes.
    folder = _landed_log(spark, scratch_dir, per_chunk=10)
    out, chk = f"{scratch_dir}/partials", f"{scratch_dir}/partials_chk"
    stream = stream_message_folder(spark, folder, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_summary_partials_job(stream, out, chk, available_now=True))
    written = read_result_table(spark, out, SUMMARY_PARTIALS_SCHEMA, partitions=("batch_id",))
    assert written.select("batch_id").distinct().count() == 4
    # Some minute and country is split over two batches, so merging is exercised.
    assert written.groupBy("window_start", "origin_country").count().where("count > 1").count() > 0

    streamed = hourly_and_daily_from_partials(written.drop("batch_id"))
    batch = hourly_and_daily_rollup(summarizable_states(parse_messages(spark.read.parquet(folder))))
    assert _sorted(streamed.collect()) == _sorted(batch.collect())


def test_alert_episodes_close_when_the_watermark_passes(spark, scratch_dir):
    folder = f"{scratch_dir}/messages"
    out, chk = f"{scratch_dir}/episodes", f"{scratch_dir}/episodes_chk"
    # Made-up fast aircraft, landed and drained one file at a time: an episode spans the first
    # two files; an alert at 1000 s moves the watermark to 880 s and closes it; a late alert at
    # 100 s is dropped; an alert an hour later closes the 1000 s episode and stays open itself.
    arrivals = [[("abc123", 0, 310.0), ("abc123", 60, 330.0)], [("abc123", 150, 320.0)], [("abc123", 1000, 305.0)]]
    arrivals += [[("abc123", 100, 400.0)], [("def456", 3600, 301.0)]]
    offset = 0
    for batch in arrivals:
        values = [record(icao24=a, api_time_utc=_iso(t), velocity=v) for a, t, v in batch]
        _land(spark, folder, values, offset)
        offset += len(values)
        stream = stream_message_folder(spark, folder)
        jobs.run_to_end(jobs.start_alert_episodes_job(stream, out, chk, available_now=True))
    rows = read_result_table(spark, out, ALERT_EPISODE_SCHEMA).collect()
    got = sorted((r.icao24, r.alert_type, r.episode_start, r.episode_end, r.alerts, r.peak_velocity_mps) for r in rows)
    t0 = dt.datetime(2026, 3, 2)
    assert got == [
        ("abc123", "HIGH_SPEED", t0, t0 + dt.timedelta(seconds=150), 3, 330.0),
        ("abc123", "HIGH_SPEED", t0 + dt.timedelta(seconds=1000), t0 + dt.timedelta(seconds=1000), 1, 305.0),
    ]


def test_alert_episodes_job_writes_the_closed_batch_episodes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    streamed = {tuple(r) for r in streams.alert_episodes_job(spark, folder).collect()}
    batch = telemetry.alert_episodes(spark, folder)
    newest = batch.agg(F.max("episode_end")).first()[0]
    # One batch reads the whole landed log, so nothing is late; the final watermark is the
    # newest alert time minus two minutes, and an episode closes 120 s after its last alert.
    closed = dt.timedelta(seconds=240)
    batch_rows = {tuple(r) for r in batch.collect()}
    assert streamed <= batch_rows
    assert {r for r in batch_rows if r[3] + closed < newest} <= streamed
    assert streamed
