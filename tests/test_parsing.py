"""Parsing messages, the three filters, and quarantine reasons."""

from __future__ import annotations

import datetime as dt
import json

from conftest import messages_df, record
from skytrace.operators.parsing import (
    airborne_states,
    identified_states,
    parse_messages,
    quarantined_messages,
    summarizable_states,
)
from skytrace.schemas import PARSED_COLUMNS


def test_parse_keeps_every_message_and_types_fields(spark):
    good = record(velocity=250.5, baro_altitude=9000, time_position=1772409590, sensors=None)
    text_in_number = json.dumps(record(icao24="b00001")).replace('"latitude": 10.0', '"latitude": "n/a"')
    nan_speed = json.dumps(record(icao24="b00002")).replace('"velocity": null', '"velocity": NaN')
    array_sensors = json.dumps(record(icao24="b00003", sensors=None)).replace('"sensors": null', '"sensors": [1, 2]')
    msgs = messages_df(spark, [good, text_in_number, nan_speed, array_sensors, '{"icao24": "trunc', None])
    rows = parse_messages(msgs).select(*PARSED_COLUMNS).collect()
    assert len(rows) == 6
    by_id = {r.icao24: r for r in rows}
    assert by_id["abc123"].velocity == 250.5 and by_id["abc123"].baro_altitude == 9000.0
    assert by_id["abc123"].time_position == 1772409590
    assert by_id["b00001"].latitude is None and by_id["b00001"].longitude == 20.0
    assert str(by_id["b00002"].velocity) == "nan"
    assert by_id["b00003"].sensors.replace(" ", "") == "[1,2]"
    broken = [r for r in rows if r.icao24 is None]
    assert len(broken) == 2 and all(r.callsign is None and r.api_time is None for r in broken)


def test_event_time_needs_iso_text_with_offset(spark):
    texts = [
        ("2026-03-02T00:00:15+00:00", dt.datetime(2026, 3, 2, 0, 0, 15)),
        ("2026-03-02T00:00:15.250000+00:00", dt.datetime(2026, 3, 2, 0, 0, 15, 250000)),
        ("2026-03-02T01:00:15+01:00", dt.datetime(2026, 3, 2, 0, 0, 15)),
        ("2026-03-02T00:00:15Z", dt.datetime(2026, 3, 2, 0, 0, 15)),
        ("2026-03-02 00:00:15", None),
        ("03/02/2026 00:00:15", None),
        ("unknown", None),
        ("", None),
    ]
    msgs = messages_df(spark, [record(icao24=f"c{i:05d}", api_time_utc=t) for i, (t, _) in enumerate(texts)])
    got = {r.icao24: r.api_event_time for r in parse_messages(msgs).collect()}
    for i, (_, want) in enumerate(texts):
        assert got[f"c{i:05d}"] == want


def test_filters(spark):
    values = [
        record(icao24="d00001"),
        record(icao24=""),
        record(icao24=None),
        record(icao24="d00002", on_ground=None),
        record(icao24="d00003", on_ground=True),
        record(icao24="d00004", origin_country=None),
        record(icao24="d00005", api_time_utc="garbage"),
    ]
    parsed = parse_messages(messages_df(spark, values))
    ids = lambda df: sorted(r.icao24 for r in df.collect())
    assert ids(identified_states(parsed)) == ["", "d00001", "d00002", "d00003", "d00004", "d00005"]
    assert ids(airborne_states(parsed)) == ["", "d00001", "d00004", "d00005"]
    assert ids(summarizable_states(parsed)) == ["", "d00001"]


def test_quarantine_reasons(spark):
    values = [record(icao24="e00001"), record(icao24=None), record(icao24=""), '{"icao24": "x', "[1, 2]", None]
    got = {r.msg_offset: r.reason for r in quarantined_messages(messages_df(spark, values)).collect()}
    assert got == {1: "no_icao24", 3: "unparseable", 4: "unparseable", 5: "unparseable"}


def test_parse_reads_one_column_and_parses_once(spark):
    msgs = messages_df(spark, [record()])
    plan = summarizable_states(parse_messages(msgs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
