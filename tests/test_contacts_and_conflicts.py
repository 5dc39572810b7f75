"""Silences, landings after alerts, conflict forecasts, fleet use and the complete history, each against a plain version in Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from math import isfinite

import numpy as np
import pyarrow as pa
import pytest
from conftest import messages_df, record
from pyspark.sql import functions as F

from skytrace.functions import parse_instant
from skytrace.operators import conflicts
from skytrace.operators.conflicts import conflict_forecast
from skytrace.plans import ingest, streams, telemetry
from skytrace.schemas import LOST_CONTACT_SCHEMA
from skytrace.sources.messages import stream_message_folder
from skytrace.sources.results import read_result_table
from skytrace.streaming import jobs
from skytrace.streaming.sinks import latest_version

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.001", "odd")]
RADIUS_M = 6_371_000


def first_of_each_instant(rows):
    """Per aircraft, its observations in time order; of equal times the one with the smallest offset."""
    timelines = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.msg_offset):
        if r.icao24 and r.api_event_time is not None:
            timelines[r.icao24].setdefault(r.api_event_time, r)
    return {aircraft: [seen[t] for t in sorted(seen)] for aircraft, seen in timelines.items()}


def plain_silences(rows):
    timelines = first_of_each_instant(rows)
    newest = max((line[-1].api_event_time for line in timelines.values()), default=None)
    for aircraft, line in timelines.items():
        place = (None,) * 4
        for r, later in zip(line, [*line[1:], None]):
            if r.latitude is not None and r.longitude is not None:
                place = (r.api_event_time, r.latitude, r.longitude, r.baro_altitude)
            again = later and later.api_event_time
            if r.on_ground is False and (again or newest) - r.api_event_time > timedelta(minutes=10):
                yield (aircraft, r.api_event_time, again, r.callsign, *place)


def plain_landings(rows, alerts):
    landings = defaultdict(list)
    status = first_of_each_instant([r for r in rows if r.on_ground is not None])
    for aircraft, line in status.items():
        for before, r in zip(line, line[1:]):
            if r.on_ground and not before.on_ground:
                landings[aircraft].append(r)
    for a in alerts:
        found = (None,) * 4
        for r in landings[a.icao24] if a.api_event_time else ():
            wait = r.api_event_time - a.api_event_time
            if timedelta(0) < wait <= timedelta(minutes=30):
                found = (r.api_event_time, wait.total_seconds(), r.latitude, r.longitude)
                break
        yield (a.msg_offset, a.alert_type, a.icao24, a.callsign, a.origin_country, a.api_event_time, *found)


def same(found, expected):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def run_in_batches(spark, log, start, scratch_dir, batches):
    """Run a job that keeps a table and a store over the log, dealt out over several micro-batches."""
    for part in range(batches):
        log.where(F.pmod(F.hash("msg_offset"), F.lit(batches)) == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
    table = f"{scratch_dir}/table"
    messages = stream_message_folder(spark, f"{scratch_dir}/topic", 1)
    jobs.run_to_end(start(messages, table, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint", available_now=True))
    return table


@pytest.mark.parametrize("folder", FOLDERS)
def test_lost_contacts(spark, folder, scratch_dir):
    rows = telemetry.parsed_log(spark, folder, carry=("msg_offset",)).collect()
    expected = list(plain_silences(rows))
    same(streams.lost_contact_job(spark, folder).collect(), expected)
    log = spark.read.parquet(f"{folder}/state_messages.parquet")
    table = run_in_batches(spark, log, jobs.start_lost_contact_job, scratch_dir, 3)
    same(latest_version(read_result_table(spark, table, LOST_CONTACT_SCHEMA, partitions=("version",))).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landings_after_alerts(spark, folder, scratch_dir):
    parsed = telemetry.parsed_log(spark, folder, carry=("msg_offset",))
    alerts = jobs.raise_alerts(parsed, carry=("msg_offset",)).collect()
    expected = list(plain_landings(parsed.collect(), alerts))
    assert expected
    same(streams.alert_to_landing_job(spark, folder).collect(), expected)
    log = spark.read.parquet(f"{folder}/state_messages.parquet")
    same(jobs.read_alert_landings(spark, run_in_batches(spark, log, jobs.start_alert_landing_job, scratch_dir, 3)).collect(), expected)


def at(seconds, aircraft="a00001", **fields):
    """A made-up observation some seconds before or after midnight."""
    time = datetime(2026, 3, 3) + timedelta(seconds=seconds)
    return record(icao24=aircraft, api_time_utc=time.isoformat() + "+00:00", **fields)


def test_silences_and_landings_across_midnight(spark, scratch_dir):
    """Late messages end and split silences; a landing after midnight belongs to an alert before it."""
    low = {"baro_altitude": 100.0, "velocity": 90.0}
    values = [
        at(-3000, latitude=None), at(-300, **low), at(200, on_ground=True), at(5000), at(-1500, callsign="LATE"),
        at(-86400 * 40, "b00002"), at(4000, "b00002", on_ground=True), at(-400, "", **low), at(4400, "c00003"), at(4399, "c00003"),
    ]
    log = messages_df(spark, values)
    rows = jobs.parse_messages(log, carry=("msg_offset",)).collect()
    table = run_in_batches(spark, log, jobs.start_lost_contact_job, f"{scratch_dir}/silences", 4)
    found = latest_version(read_result_table(spark, table, LOST_CONTACT_SCHEMA, partitions=("version",))).collect()
    same(found, plain_silences(rows))
    assert {(r.icao24, r.callsign) for r in found} == {("a00001", "TST1"), ("a00001", "LATE"), ("b00002", "TST1")}
    alerts = jobs.raise_alerts(jobs.parse_messages(log, carry=("msg_offset",)), carry=("msg_offset",)).collect()
    table = run_in_batches(spark, log, jobs.start_alert_landing_job, f"{scratch_dir}/landings", 4)
    found = jobs.read_alert_landings(spark, table).collect()
    same(found, plain_landings(rows, alerts))
    assert {(r.icao24, r.seconds_to_landing) for r in found} == {("a00001", 500.0), ("", None)}


def track(r, seconds):
    """Latitudes and longitudes in radians along the great circle that an aircraft follows."""
    lat, lon, course = map(np.radians, (r.latitude, r.longitude, r.true_track))
    turned = r.velocity * seconds / RADIUS_M
    there = np.arcsin(np.clip(np.sin(lat) * np.cos(turned) + np.cos(lat) * np.sin(turned) * np.cos(course), -1, 1))
    return there, lon + np.arctan2(np.sin(course) * np.sin(turned) * np.cos(lat), np.cos(turned) - np.sin(lat) * np.sin(there))


def plain_conflicts(states):
    polls = defaultdict(list)
    for r in states:
        if r.icao24 is not None and r.on_ground is False and None not in (r.latitude, r.longitude, r.baro_altitude, r.velocity, r.true_track):
            if abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and all(map(isfinite, (r.baro_altitude, r.velocity, r.true_track))):
                polls[r.poll_id].append(r)
    seconds = np.arange(1201)
    for poll, members in polls.items():
        tracks = {r.state_index: track(r, seconds) for r in members}
        for a, b in combinations(sorted(members, key=lambda r: r.state_index), 2):
            gap = abs(a.baro_altitude - b.baro_altitude)
            if a.icao24 == b.icao24 or gap >= 300:
                continue
            (lat, lon), (lat_b, lon_b) = tracks[a.state_index], tracks[b.state_index]
            h = np.sin((lat_b - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat_b) * np.sin((lon_b - lon) / 2) ** 2
            distance = 2 * RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
            near = np.flatnonzero(distance < 9260)
            if len(near):
                yield (poll, a.state_index, b.state_index, a.icao24, b.icao24, int(near[0])), (float(distance[near[0]]), gap)


def check_conflicts(states, found):
    expected, found = dict(plain_conflicts(states)), {tuple(r[:6]): tuple(r[6:]) for r in found}
    assert found.keys() == expected.keys()
    for key, measures in found.items():
        assert measures == pytest.approx(expected[key], abs=0.01)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_conflict_forecast(spark, folder):
    states = ingest.normalize_states(spark, folder)
    wanted = states.select("poll_id").distinct().orderBy("poll_id").limit(3)
    some = states.join(wanted, "poll_id")
    check_conflicts(some.collect(), conflict_forecast(some).collect())


def test_conflicts_on_the_whole_globe(spark):
    """Made-up courses: head on over the 180th meridian and a pole, one behind the other, standing still, and at band edges."""
    places = [
        ("a", 0.0, 179.5, 3000.0, 200.0, 90.0), ("b", 0.0, -179.5, 3299.9, 200.0, 270.0), ("c", 0.0, 179.5, 3300.0, 200.0, 90.0),
        ("d", 89.5, 0.0, -20.0, 250.0, 0.0), ("e", 89.5, 180.0, 250.0, 250.0, 0.0), ("f", 90.0, 10.0, 9000.0, 0.0, 5.0),
        ("g", 90.0, -70.0, 9000.0, 0.0, 5.0), ("g", 90.0, -70.0, 9000.0, 0.0, 5.0), ("h", 40.0, 5.0, 1e300, 100.0, 0.0),
        ("i", 40.1, 5.0, 1e300, -100.0, 0.0), ("j", 10.0, 10.0, 100.0, float("nan"), 0.0), ("k", 10.0, 10.0, 100.0, 1.0, None),
    ]
    columns = "icao24 string, latitude double, longitude double, baro_altitude double, velocity double, true_track double"
    states = spark.createDataFrame([(1, i, False, *p) for i, p in enumerate(places)], f"poll_id long, state_index int, on_ground boolean, {columns}")
    found = check_conflicts(states.collect(), conflict_forecast(states).collect())
    assert {key[3:5] for key in found} == {("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("h", "i")}
    assert conflict_forecast(states.limit(0)).isEmpty()


def test_small_polls_are_compared_together(monkeypatch):
    """Made up: 1,000 polls, one without an id, of three aircraft in one place; batches end within polls."""
    polls = [None, *range(999)]
    rows = pa.table(
        {
            "poll_id": pa.array(np.repeat(np.array(polls, dtype=object), 3), pa.int64()),
            "band": pa.array([10] * 3000),
            "above": pa.array([0, 0, 1] * 1000, pa.int32()),
            "state_index": pa.array([2, 5, 1] * 1000, pa.int32()),
            "icao24": ["a", "b", "c"] * 1000,
            **{c: [v] * 3000 for c, v in (("latitude", 10.0), ("longitude", 20.0), ("velocity", 200.0), ("true_track", 90.0))},
            "baro_altitude": [3100.0, 3200.0, 3450.0] * 1000,
        }
    )
    calls, compare = [], conflicts._first_conflicts
    monkeypatch.setattr(conflicts, "_first_conflicts", lambda *args: calls.append(1) or compare(*args))
    monkeypatch.setattr(conflicts, "_PAIRS", 700)
    found = pa.Table.from_batches(conflicts.conflicts_of_groups(iter(rows.to_batches(max_chunksize=1000)), 1200, 9260.0, 300.0))
    pairs = [(2, 5, "a", "b"), (1, 5, "c", "b")]
    columns = ("poll_id", "state_index", "other_state_index", "icao24", "other_icao24")
    assert len(found) == 2000 and set(zip(*(found[c].to_pylist() for c in columns))) == {(p, *x) for p in polls for x in pairs}
    assert len(calls) < 10


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleet_utilisation(spark, folder):
    flights = telemetry.flight_segments_by_contact(spark, folder).collect()
    entries = defaultdict(list)
    for e in spark.read.parquet(f"{folder}/aircraft_registry.parquet").collect():
        if e.icao24 is not None:
            entries[e.icao24.strip(" ").lower()].append(e)
    fleets = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for f in flights:
        aircraft = f.icao24.strip(" ").lower()
        held = [e for e in entries[aircraft] if e.valid_from <= f.flight_start]
        entry = max(held, key=lambda e: (e.valid_from, e.entry_id), default=None)
        names = [(entry and getattr(entry, c)) for c in ("operator", "aircraft_type")]
        figures = fleets[(f.flight_start.date(), *["Unknown" if n is None else n for n in names])]
        figures[0] += 1
        figures[1].add(aircraft)
        figures[2] += f.duration_seconds / 3600
        figures[3] += f.distance_m / 1000
    found = {tuple(r[:3]): tuple(r[3:]) for r in telemetry.fleet_utilisation_report(spark, folder).collect()}
    assert found.keys() == fleets.keys()
    for key, (count, aircraft, hours, km) in fleets.items():
        assert found[key] == pytest.approx((count, len(aircraft), hours, km))


@pytest.mark.parametrize("folder", FOLDERS)
def test_complete_history(spark, folder):
    event_time = parse_instant("api_time_utc").alias("event_time")
    sources = {
        "LOG": (telemetry.parsed_log(spark, folder, carry=("msg_offset",)), ["msg_offset"]),
        "POLL": (ingest.normalize_states(spark, folder), ["poll_id", "state_index"]),
        "ARCHIVE": (ingest.archive_scan(spark, folder), ["file_name", "line_no"]),
    }
    values = ["callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity", "on_ground"]
    expected, seen = {}, defaultdict(set)
    for source, (rows, order) in sources.items():
        for r in sorted(rows.select("icao24", event_time, *order, *values).collect(), key=lambda r: r[2 : 2 + len(order)]):
            if r.icao24 and r.event_time is not None:
                expected.setdefault(r[:2], (source, *[r[c] for c in values]))
                seen[r[:2]].add(source)
    same(
        ingest.complete_history_job(spark, folder).collect(),
        [(*key, row[0], *[s in seen[key] for s in sources], *row[1:]) for key, row in expected.items()],
    )
