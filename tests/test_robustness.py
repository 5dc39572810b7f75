"""Odd values, new checkpoints and published topics: what a long-running feed meets sooner or later."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from conftest import messages_df, record
from pyspark.sql import functions as F

from skytrace import launch
from skytrace.operators.parsing import parse_messages, quarantined_messages
from skytrace.plans import ingest, reports, streams, telemetry
from skytrace.schemas import ALERT_SCHEMA, ENRICHED_SUMMARY_SCHEMA, PARSED_SCHEMA, POSITION_SCHEMA, RECORD_SCHEMA
from skytrace.sources.exports import read_newest_export
from skytrace.sources.messages import stream_message_folder
from skytrace.sources.results import read_result_table
from skytrace.streaming import jobs

GOOD = json.dumps(record(icao24="a00001"))
# Deliberately corrupted texts, made up for the tests.
NOT_WHOLE = [GOOD + " trailing", GOOD + GOOD, GOOD + "}", GOOD + "," + GOOD, GOOD[:-5], "", "  ", "[1]", "5", "null", f"[{GOOD}]", None]


def test_only_whole_objects_are_parsed(spark):
    log = messages_df(spark, [GOOD, f" {GOOD}\n", *NOT_WHOLE])
    parsed = [r.icao24 for r in parse_messages(log, carry=("msg_offset",)).orderBy("msg_offset").collect()]
    assert parsed == ["a00001", "a00001", *[None] * len(NOT_WHOLE)]
    reasons = {r.msg_offset: r.reason for r in quarantined_messages(log).collect()}
    assert reasons == {i + 2: "unparseable" for i in range(len(NOT_WHOLE))}


def test_no_text_passes_as_whole_by_ending_the_check_itself(spark):
    forged = ['{"icao24":"a"},{"_end":1}]', '{"icao24":"a"},{"_end":0}] ', '{"icao24":"a"}]']
    assert [r.icao24 for r in parse_messages(messages_df(spark, forged)).collect()] == [None] * 3
    assert quarantined_messages(messages_df(spark, forged)).count() == 3


def test_an_export_replaces_earlier_ones_at_its_place(spark, scratch_dir):
    place = f"{scratch_dir}/export"
    assert read_newest_export(spark, place, RECORD_SCHEMA).count() == 0
    for number, polls in enumerate(([1772409600, 1772409615], [1772409600], [])):
        _polls(spark, f"{scratch_dir}/{number}", polls)
        assert ingest.sample_export_job(spark, f"{scratch_dir}/{number}", place=place).count() == 2 * len(polls)
    assert read_newest_export(spark, place, RECORD_SCHEMA).count() == 0


def _polls(spark, folder, times):
    """Made-up polls of two aircraft each."""
    state = ["a0000{}", "TST1    ", "Testland", "{}", "{}", "10.0", "20.0", "900.0", "false", "90.0", "1.0", "0.0", None, "950.0", "1000", "false", "0"]
    rows = [(i, t, [[None if v is None else v.format(k if j == 0 else t) for j, v in enumerate(state)] for k in (1, 2)]) for i, t in enumerate(times)]
    spark.createDataFrame(rows, "poll_id long, time long, states array<array<string>>").write.parquet(f"{folder}/poll_snapshots.parquet")


def test_epochs_in_other_units_lose_only_their_own_text(spark, scratch_dir):
    _polls(spark, scratch_dir, [1772409600, 1772409600000, 1772409600000000])
    assert [r.api_time_utc for r in ingest.normalize_states(spark, scratch_dir).orderBy("poll_id").collect()] == ["2026-03-02T00:00:00+00:00"] * 2 + [None] * 4
    assert ingest.poll_publish_job(spark, scratch_dir).count() == 6
    assert ingest.sample_export_job(spark, scratch_dir).filter("icao24 is not null").count() == 6
    assert [r.aircraft_count for r in ingest.snapshot_country_summary(spark, scratch_dir).collect()] == [2]


def test_replay_with_original_times(spark, scratch_dir):
    lines = [(f"f{i}", n, json.dumps(record(icao24=f"a{i}{n}"))) for i in (2, 1) for n in (2, 1)]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/archive_lines.parquet")
    rows = ingest.archive_replay_job(spark, scratch_dir, original_times=True).collect()
    assert {r.api_time_utc for r in rows} == {"2026-03-02T00:00:00+00:00"}
    at = F.lit(dt.datetime(2026, 3, 3)).cast("timestamp")
    assert {r.api_time_utc for r in ingest.archive_replay_job(spark, scratch_dir, at).collect()} == {"2026-03-03T00:00:00+00:00"}


def test_a_new_checkpoint_cannot_replace_earlier_output(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    messages_df(spark, [record(icao24=f"a{i}", on_ground=False, velocity=1.0) for i in range(5)]).write.parquet(topic)
    starters = {
        "summary": jobs.start_country_summary_job,
        "partials": jobs.start_summary_partials_job,
        "latest": jobs.start_latest_state_job,
        "console": jobs.start_console_job,
        "enriched": lambda m, o, c, available_now: jobs.start_enriched_summary_job(m, o, c, _dimension(spark, []), available_now),
        "quarantine": lambda m, o, c, available_now: jobs.start_quarantine_job(m, o, o + "-accepted", c, available_now),
    }
    for name, start in starters.items():
        out = f"{scratch_dir}/{name}"
        jobs.run_to_end(start(stream_message_folder(spark, topic), out, f"{out}-cp", available_now=True))
        before = spark.read.parquet(out).count()
        with pytest.raises(ValueError, match="another checkpoint"):
            start(stream_message_folder(spark, topic), out, f"{out}-cp2", available_now=True)
        jobs.run_to_end(start(stream_message_folder(spark, topic), out, f"{out}-cp", available_now=True))
        assert spark.read.parquet(out).count() == before


def _dimension(spark, rows):
    return lambda: spark.createDataFrame(rows, "country string, region string, continent string")


def test_dimension_is_read_anew_for_each_batch(spark, scratch_dir):
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    for start, region in ((0, "Old Region"), (1, "New Region")):
        messages_df(spark, [record(icao24="a1", on_ground=False)], start).write.mode("append").parquet(topic)
        dimension = _dimension(spark, [("Testland", region, "Testia")])
        jobs.run_to_end(jobs.start_enriched_summary_job(stream_message_folder(spark, topic), out, f"{scratch_dir}/cp", dimension, True))
    table = read_result_table(spark, out, ENRICHED_SUMMARY_SCHEMA, partitions=("batch_id",))
    assert {(r.batch_id, r.region) for r in table.collect()} == {(0, "Old Region"), (1, "New Region")}


def test_missing_and_empty_result_folders(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/empty")
    for folder in ("missing", "empty"):
        table = read_result_table(spark, f"{scratch_dir}/{folder}", POSITION_SCHEMA)
        assert table.count() == 0 and table.columns == POSITION_SCHEMA.fieldNames()


def test_console_job_returns_what_it_wrote(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = streams.console_job(spark, folder)
    assert got.columns == PARSED_SCHEMA.fieldNames()
    assert got.exceptAll(telemetry.identified(spark, folder)).count() == 0
    assert got.count() == telemetry.identified(spark, folder).count()


def test_dashboard_figures_equal_the_single_reports(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    row = streams.dashboard_refresh_job(spark, folder).first().asDict()
    for name, value in row.items():
        assert getattr(reports, f"kpi_{name}")(spark, folder).first()[0] == pytest.approx(value), name


def test_launcher_runs_the_alerts_mode(spark, scratch_dir):
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/alerts"
    messages_df(spark, [record(icao24="a1", on_ground=False, velocity=320.0), record(icao24="a2", on_ground=False, velocity=1.0)]).write.parquet(topic)
    launch.main(["--mode", "alerts", "--source", topic, "--output", out, "--checkpoint", f"{scratch_dir}/cp", "--available-now"])
    assert [r.icao24 for r in read_result_table(spark, out, ALERT_SCHEMA).collect()] == ["a1"]
