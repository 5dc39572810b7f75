"""Implausible positions, reduced tracks and the fields that messages carry, each against a plain version in Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from math import asin, atan2, cos, isclose, radians, sin, sqrt

import numpy as np
import pytest
from conftest import messages_df, record

from skytrace.operators.drift import schema_drift
from skytrace.operators.tracks import implausible_positions, kept_points, simplified_tracks
from skytrace.plans import telemetry
from skytrace.plans.common import parsed_log
from skytrace.schemas import RECORD_COLUMNS

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.001", "odd")]
RADIUS_M = 6_371_000


def distance_m(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(radians, p)) for p in (a, b))
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * RADIUS_M * asin(min(1.0, sqrt(h)))


def bearing(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(radians, p)) for p in (a, b))
    east = sin(lon2 - lon1) * cos(lat2)
    return atan2(east, cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(lon2 - lon1))


def from_arc_m(p, a, b):
    """Cross-track distance by bearings, or the nearer end where the point is not beside the arc."""
    ends = min(distance_m(a, p), distance_m(b, p))
    if distance_m(a, b) == 0:
        return ends
    angle, back = bearing(a, p) - bearing(a, b), bearing(b, p) - bearing(b, a)
    if cos(angle) <= 0 or cos(back) <= 0:
        return ends
    return abs(asin(sin(distance_m(a, p) / RADIUS_M) * sin(angle))) * RADIUS_M


def plain_kept(track):
    if len(track) < 3:
        return list(range(len(track)))
    distances = [from_arc_m(p, track[0], track[-1]) for p in track[1:-1]]
    farthest = max(distances)
    if farthest <= 100:
        return [0, len(track) - 1]
    middle = distances.index(farthest) + 1
    return plain_kept(track[: middle + 1])[:-1] + [middle + i for i in plain_kept(track[middle:])]


def on_globe(r):
    return r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180


def timelines(rows, time):
    """Per aircraft, its positioned observations by time; of equal times the one with the smallest offset."""
    found = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.msg_offset):
        if r.icao24 and r[time] is not None and on_globe(r):
            found[r.icao24].setdefault(r[time], r)
    return {aircraft: [seen[t] for t in sorted(seen)] for aircraft, seen in found.items()}


def plain_implausible(rows):
    for line in timelines(rows, "time_position").values():
        last = line[0]
        for r in line[1:]:
            distance = distance_m((last.latitude, last.longitude), (r.latitude, r.longitude))
            speed = distance / (r.time_position - last.time_position)
            if speed > 400:
                yield (r.msg_offset, r.icao24, r.time_position, r.latitude, r.longitude, last.time_position, distance, speed)
            else:
                last = r


@pytest.mark.parametrize("folder", FOLDERS)
def test_implausible_positions_agree_with_a_plain_walk_along_each_track(spark, folder):
    rows = parsed_log(spark, folder, carry=("msg_offset",)).collect()
    found = sorted(map(tuple, telemetry.implausible_positions(spark, folder).collect()))
    expected = sorted(plain_implausible(rows))
    assert [r[:6] for r in found] == [r[:6] for r in expected]
    assert all(isclose(x, y, rel_tol=1e-9) for r, e in zip(found, expected) for x, y in zip(r[6:], e[6:]))


def test_a_jump_away_is_implausible_and_never_measured_from(spark):
    # Made up: an aircraft that jumps for two messages and returns, with a copy of one of them.
    rows = [(1, "a", 0, 10.0, 20.0), (2, "a", 10, 50.0, 20.0), (3, "a", 20, 50.0, 20.01), (4, "a", 30, 10.01, 20.0)]
    rows += [(9, "a", 10, 10.0, 20.0), (5, "b", 40, 80.0, 0.0)]
    log = spark.createDataFrame(rows, "msg_offset long, icao24 string, time_position long, latitude double, longitude double")
    found = sorted(implausible_positions(log).collect())
    assert [(r.msg_offset, r.plausible_time) for r in found] == [(2, 0), (3, 0)]
    assert implausible_positions(log.limit(0)).collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_tracks_agree_with_a_plain_reduction_of_every_flight(spark, folder):
    rows = [r for r in parsed_log(spark, folder, carry=("msg_offset",)).collect() if r.on_ground is False]
    expected = []
    for aircraft, line in timelines(rows, "last_contact_time").items():
        flights = [[line[0]]]
        for before, r in zip(line, line[1:]):
            if r.last_contact_time - before.last_contact_time > dt.timedelta(minutes=10):
                flights.append([])
            flights[-1].append(r)
        for flight in flights:
            for n, i in enumerate(plain_kept([(r.latitude, r.longitude) for r in flight]), 1):
                r = flight[i]
                expected.append((aircraft, flight[0].last_contact_time, n, r.last_contact_time, r.latitude, r.longitude, r.baro_altitude))
    found = telemetry.map_tracks(spark, folder).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_tracks_that_span_several_batches_are_reduced_whole(spark):
    # Made up: two flights that turn once, dealt to Python in batches of seven rows.
    times = [dt.datetime(2026, 3, 2) + dt.timedelta(seconds=15 * i) for i in range(41)]
    rows = [(a, times[0], t, 0.01 * abs(i - 20), 0.01 * i, None) for a in ("a", "b") for i, t in enumerate(times)]
    columns = "icao24 string, flight_start timestamp, contact_time timestamp, latitude double, longitude double, baro_altitude double"
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = simplified_tracks(spark.createDataFrame(rows, columns)).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.icao24, r.point_no, r.contact_time) for r in found) == [
        (a, n, times[i]) for a in ("a", "b") for n, i in ((1, 0), (2, 20), (3, 40))
    ]


def test_smooth_tracks_are_reduced_to_the_same_points_as_by_the_plain_version():
    # Made up: aircraft that turn a little at every step, some across the date line.
    rng = np.random.default_rng(5)
    for _ in range(20):
        course = np.cumsum(rng.normal(0, 0.05, 300)) + rng.uniform(0, 6)
        lat = rng.uniform(-60, 60) + np.cumsum(0.01 * np.cos(course))
        lon = (rng.choice([179.5, 20]) + np.cumsum(0.01 * np.sin(course)) + 180) % 360 - 180
        kept = np.flatnonzero(kept_points(lat, lon)).tolist()
        assert kept == plain_kept(list(zip(lat.tolist(), lon.tolist())))
        assert 2 < len(kept) < 150


def test_tracks_across_the_date_line_standing_still_and_turning_back():
    def kept(*track):
        lat, lon = np.array(track, dtype=float).T
        return np.flatnonzero(kept_points(lat, lon)).tolist()

    assert kept((0, 179), (0, 179.9), (0, -179.5), (0, -179)) == [0, 3]
    assert kept((0, 179), (0.1, 180), (0, -179)) == [0, 1, 2]
    assert kept((5, 5)) == [0]
    assert kept((5, 5), (5, 5), (5, 5)) == [0, 2]
    assert kept((5, 5), (5, 6), (5, 6), (5, 5)) == [0, 1, 3]
    assert kept((0, 0), (0, 2), (0, 1)) == [0, 1, 2]


def plain_drift(rows):
    """Fields by JSON type of every message that is one whole object, read with the standard library."""
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", tuple: "object", type(None): "null"}
    found = defaultdict(list)
    for r in rows:
        try:
            members = json.loads(bytes(r.value), object_pairs_hook=tuple)
        except (TypeError, ValueError):
            continue
        if isinstance(members, tuple):
            names = {name for name, _ in members}
            pairs = {(name, kinds[type(value)]) for name, value in members}
            for pair in pairs | {(name, "missing") for name in RECORD_COLUMNS if name not in names}:
                found[pair].append(r.msg_offset)
    return {(*pair, len(offsets), min(offsets), max(offsets)) for pair, offsets in found.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_agrees_with_the_standard_json_reader(spark, folder):
    from skytrace.sources.messages import read_message_log

    found = telemetry.schema_drift_report(spark, folder).drop("record_type").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_drift(read_message_log(spark, folder).collect())


def test_schema_drift_of_odd_messages(spark):
    values = [
        record(velocity="12"),
        '{"velocity":NaN,"Velocity":1,"extra":{"velocity":true}}',
        '{"icao24":"a","icao24":7}',
        '{"squawk":[],"deep":{"x":1,"x":2}}',
        "{}",
        '{"icao24":"a"} more',
        '{"icao24":"a"',
        "[1]",
        "",
        None,
    ]
    log = messages_df(spark, values)
    rows = schema_drift(log).collect()
    assert {tuple(r)[:2] + tuple(r)[3:] for r in rows} == plain_drift(log.collect())
    types = {r.field: r.record_type for r in rows}
    assert types["api_time"] == "BIGINT" and types["Velocity"] is None and types["position_source"] == "INT"
    for name in set(RECORD_COLUMNS) - {"icao24"}:
        assert sum(r.messages for r in rows if r.field == name) == 5
    assert schema_drift(log.limit(0)).collect() == []


def test_schema_drift_parses_a_message_once(spark, capsys):
    """One parse gives the fields; the second is for text that has none, and no condition repeats either."""
    schema_drift(messages_df(spark, ["{}"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 2 and plan.count("ArrowEvalPython") == 1
