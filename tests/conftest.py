from __future__ import annotations

import json
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# The Python workers that Spark starts find the library here.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="skytrace-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("skytrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="skytrace-case-")


def record(**fields):
    """A state record with every field present; unspecified ones are null.

    Values are made up for the tests.
    """
    from skytrace.schemas import RECORD_COLUMNS

    base = {c: None for c in RECORD_COLUMNS}
    base.update(
        {
            "icao24": "abc123",
            "callsign": "TST1",
            "origin_country": "Testland",
            "on_ground": False,
            "api_time": 1772409600,
            "api_time_utc": "2026-03-02T00:00:00+00:00",
            "last_contact_utc": "2026-03-02T00:00:00+00:00",
            "ingested_at_utc": "2026-03-02T00:00:01.000001+00:00",
            "latitude": 10.0,
            "longitude": 20.0,
        }
    )
    base.update(fields)
    return base


def messages_df(spark, values, start_offset=0):
    """A message-log DataFrame; each value is a dict (encoded as JSON) or raw text."""
    import datetime as dt

    from skytrace.schemas import MESSAGE_LOG_SCHEMA

    rows = []
    for i, v in enumerate(values):
        text = v if isinstance(v, str) or v is None else json.dumps(v)
        key = None
        if isinstance(v, dict):
            key = v.get("icao24") or "unknown"
        rows.append(
            (
                start_offset + i,
                0,
                key.encode() if key is not None else None,
                text.encode() if text is not None else None,
                dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=i),
            )
        )
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)
