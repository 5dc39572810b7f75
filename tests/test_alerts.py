"""Alert rules: strict bounds, overlapping rules, nulls, NaN, and one read of the input."""

from __future__ import annotations

import json

import pytest

from conftest import messages_df, record
from skytrace.operators.alerts import raise_alerts
from skytrace.operators.parsing import parse_messages


def alert_types(spark, values):
    df = raise_alerts(parse_messages(messages_df(spark, values)))
    return sorted(r.alert_type for r in df.collect())


@pytest.mark.parametrize(
    "altitude,speed,expected",
    [
        (500.0, 80.0, []),
        (400.0, 70.0, []),
        (9000.0, 300.0, []),
        (499.99, 70.01, ["LOW_ALTITUDE"]),
        (-10.0, 80.0, ["LOW_ALTITUDE"]),
        (400.0, 301.0, ["HIGH_SPEED", "LOW_ALTITUDE"]),
        (None, 301.0, ["HIGH_SPEED"]),
        (400.0, None, []),
    ],
)
def test_rule_bounds(spark, altitude, speed, expected):
    assert alert_types(spark, [record(baro_altitude=altitude, velocity=speed)]) == expected


def test_ground_flag_true_or_null_raises_nothing(spark):
    values = [record(on_ground=True, baro_altitude=400.0, velocity=301.0), record(on_ground=None, baro_altitude=400.0, velocity=301.0)]
    assert alert_types(spark, values) == []


def test_nan_speed_is_high_speed(spark):
    text = json.dumps(record(baro_altitude=9000.0)).replace('"velocity": null', '"velocity": NaN')
    assert alert_types(spark, [text]) == ["HIGH_SPEED"]


def test_alert_needs_no_time_position_or_country(spark):
    value = record(api_time_utc="bad", latitude=None, longitude=None, origin_country=None, velocity=350.0)
    rows = raise_alerts(parse_messages(messages_df(spark, [value]))).collect()
    assert len(rows) == 1 and rows[0].api_event_time is None and rows[0].alert_message == "Aircraft speed is above 300 m/s"


def test_both_rules_share_one_scan(spark):
    df = raise_alerts(parse_messages(messages_df(spark, [record(velocity=350.0, baro_altitude=100.0)])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1
