"""File readers, strict archive scans, replay restamping and approximate distinct counts."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from skytrace.plans import ingest, telemetry
from skytrace.sources.dimension import read_country_csv


def _write(path: str, text: str) -> None:
    with open(path, "w") as f:
        f.write(text)


def test_replay_sets_every_time_to_one_instant(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    at = dt.datetime(2026, 5, 1, 12, 30, 15, 250000)
    replayed = ingest.archive_replay_job(spark, folder, at=F.lit(at).cast("timestamp"))
    assert replayed.count() == ingest.archive_scan(spark, folder).count() > 0
    epochs = replayed.select("time_position", "last_contact", "api_time").distinct().collect()
    seconds = int((at - dt.datetime(1970, 1, 1)).total_seconds())
    assert [tuple(r) for r in epochs] == [(seconds, seconds, seconds)]
    texts = replayed.select("api_time_utc", "time_position_utc", "last_contact_utc", "ingested_at_utc").distinct()
    assert [tuple(r) for r in texts.collect()] == [("2026-05-01T12:30:15.250000+00:00",) * 4]


def test_country_csv_keeps_rows_as_written(spark, scratch_dir):
    path = f"{scratch_dir}/countries.csv"
    # Made-up dimension rows: a repeated country, a blank line and a padded value.
    _write(path, "country,region,continent\nTestland,North,Europe\n\nTestland,North,Europe\nOtherland, South ,Asia\n")
    rows = sorted(tuple(r) for r in read_country_csv(spark, path).collect())
    assert rows == [("Otherland", " South ", "Asia"), ("Testland", "North", "Europe"), ("Testland", "North", "Europe")]


def test_approximate_distinct_aircraft_is_close_to_exact(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = telemetry.distinct_aircraft_per_window(spark, folder)
    approx = telemetry.approx_distinct_aircraft(spark, folder)
    joined = exact.join(approx, ["window_start", "origin_country"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.distinct_aircraft is not None and r.approx_aircraft is not None
        assert abs(r.approx_aircraft - r.distinct_aircraft) <= max(1, 0.06 * r.distinct_aircraft)
