"""Compacting the tables of the stream jobs: no row lost or repeated, few files, and old or new rows but never both."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from skytrace.plans import streams
from skytrace.plans.common import log_alerts, log_positions
from skytrace.sources.messages import read_message_log
from skytrace.streaming import compaction
from skytrace.streaming.compaction import compact, read_compacted

SCHEMA = T.StructType([T.StructField("icao24", T.StringType()), T.StructField("api_event_time", T.TimestampType())])
DAY = dt.datetime(2026, 3, 2, 12)


def append(spark, output, rows, files=4):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").parquet(output)


def held(spark, place):
    return Counter((r.icao24, r.api_event_time) for r in read_compacted(spark, place, SCHEMA).collect())


def data_files(place):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{place}/rows/*/*/*.parquet")}


def test_compaction_takes_in_new_rows_and_leaves_other_dates_alone(spark, scratch_dir):
    output, place = f"{scratch_dir}/stream", f"{scratch_dir}/compacted"
    compact(spark, output, place, SCHEMA)
    assert held(spark, place) == Counter()

    first = [("a", DAY), ("a", DAY), ("", None), ("b", DAY + dt.timedelta(days=1)), (None, None)]
    append(spark, output, first)
    compact(spark, output, place, SCHEMA)
    before = data_files(place)
    assert held(spark, place) == Counter(first) and len(before) == 3

    compact(spark, output, place, SCHEMA)
    assert data_files(place) == before

    second = [("a", DAY), ("c", None)]
    append(spark, output, second)
    compact(spark, output, place, SCHEMA)
    assert held(spark, place) == Counter(first + second)
    assert len(data_files(place)) == len(before) + 2
    whole = read_compacted(spark, place, SCHEMA)
    assert len(whole.where("event_date = date'2026-03-02'").select("_metadata.file_path").distinct().collect()) == 1


def test_a_large_date_gets_several_files(spark, scratch_dir):
    output, place = f"{scratch_dir}/stream", f"{scratch_dir}/compacted"
    rows = [(f"{i:06x}", DAY) for i in range(2000)]
    append(spark, output, rows)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{output}/*.parquet"))
    compact(spark, output, place, SCHEMA, file_bytes=size // 3)
    assert held(spark, place) == Counter(rows) and len(data_files(place)) in (3, 4)


def test_a_run_that_breaks_off_is_not_seen(spark, scratch_dir, monkeypatch):
    output, place = f"{scratch_dir}/stream", f"{scratch_dir}/compacted"
    append(spark, output, [("a", DAY)])
    compact(spark, output, place, SCHEMA)
    append(spark, output, [("b", DAY)])
    with monkeypatch.context() as broken:
        broken.setattr(compaction, "_finish", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            compact(spark, output, place, SCHEMA)
    assert held(spark, place) == Counter([("a", DAY)])
    compact(spark, output, place, SCHEMA)
    assert held(spark, place) == Counter([("a", DAY), ("b", DAY)])


def test_job_holds_what_one_run_over_the_log_gives(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = set()
    for name, rows in {"alerts": log_alerts(spark, folder), "latest_aircraft": log_positions(spark, folder)}.items():
        dates = {}
        for r in rows.select("icao24", "api_event_time").collect():
            dates.setdefault(r.api_event_time and r.api_event_time.date(), []).append(r)
        for date, found in dates.items():
            times = [r.api_event_time for r in found if r.api_event_time]
            expected.add((name, date, len(found), len({r.icao24 for r in found}), min(times, default=None), max(times, default=None)))
    read_message_log(spark, folder).repartition(4).write.parquet(f"{scratch_dir}/topic")
    found = streams.compacted_results(spark, f"{scratch_dir}/topic", max_files_per_trigger=2)
    assert set(map(tuple, found.collect())) == expected
