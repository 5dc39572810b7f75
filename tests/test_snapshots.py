"""Snapshots: explode, cap, counts, normalisation, time text and message encoding."""

from __future__ import annotations

import datetime as dt

from skytrace.functions import epoch_to_iso, instant_to_iso
from skytrace.operators.parsing import parse_messages
from skytrace.schemas import POLL_SNAPSHOT_SCHEMA

# Made-up states in the service's positional layout.
FULL = ["3c6444", "DLH9LF  ", "Germany", "1704067208", "1704067209", "-75.5", "45.25", "450.0", "false",
        "82.5", "90.0", "-3.0", None, "470.0", "0421", "false", "0"]


def polls(spark, rows):
    return spark.createDataFrame(rows, POLL_SNAPSHOT_SCHEMA)


def test_time_text(spark):
    df = spark.createDataFrame([(0,), (1704067199,), (-1,), (None,)], "s long")
    got = [r[0] for r in df.select(epoch_to_iso("s")).collect()]
    assert got == ["1970-01-01T00:00:00+00:00", "2023-12-31T23:59:59+00:00", "1969-12-31T23:59:59+00:00", None]
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 2, 3, 4500),), (dt.datetime(2026, 3, 2, 1, 2, 3),)], "t timestamp")
    assert [r[0] for r in ts.select(instant_to_iso("t")).collect()] == [
        "2026-03-02T01:02:03.004500+00:00",
        "2026-03-02T01:02:03+00:00",
    ]


def test_time_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067199,)], "s long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(epoch_to_iso("s")).first()[0] == "2023-12-31T23:59:59+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
