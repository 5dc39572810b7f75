"""Feed health, emergencies, position history, poll archive and traffic separation, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from conftest import messages_df, record
from pyspark.sql import functions as F

from skytrace.operators.separation import nearest_aircraft
from skytrace.plans import ingest, streams, telemetry
from skytrace.schemas import EMERGENCY_SCHEMA, POSITION_HISTORY_SCHEMA
from skytrace.sources.messages import stream_message_folder
from skytrace.sources.results import read_result_table
from skytrace.streaming import jobs
from skytrace.streaming.sinks import latest_version

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.001", "odd")]


def log_rows(spark, folder):
    """Every message with its parsed fields, in offset order."""
    raw = {r.msg_offset: r for r in spark.read.parquet(f"{folder}/state_messages.parquet").collect()}
    parsed = telemetry.parsed_log(spark, folder, carry=("msg_offset",)).orderBy("msg_offset").collect()
    return [(raw[r.msg_offset], r) for r in parsed]


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_health(spark, folder):
    unparseable = {r.msg_offset for r in telemetry.quarantined_messages(spark, folder).where("reason = 'unparseable'").collect()}
    hours, seen = defaultdict(lambda: [0] * 6 + [[]]), set()
    for message, r in log_rows(spark, folder):
        figures = hours[message.broker_time.replace(minute=0, second=0, microsecond=0)]
        bad = message.msg_offset in unparseable
        found = [
            True,
            bad,
            not bad and r.icao24 is None,
            r.icao24 is not None and r.api_event_time is None,
            r.icao24 is not None and None in (r.latitude, r.longitude),
            (message.key, message.value) in seen,
        ]
        figures[:6] = [a + b for a, b in zip(figures, found)]
        seen.add((message.key, message.value))
        if r.api_event_time is not None:
            figures[6].append((message.broker_time - r.api_event_time) / dt.timedelta(seconds=1))
    want = {}
    for hour, (*counts, delays) in hours.items():
        delays.sort()
        ranks = [delays[-(-len(delays) * p // 100) - 1] for p in (50, 95, 100)] if delays else [None] * 3
        want[hour] = (*counts, *ranks)
    assert {r.hour: tuple(r)[1:] for r in telemetry.feed_health_report(spark, folder).collect()} == want


def emergencies(rows):
    groups = defaultdict(list)
    for r in rows:
        if r.icao24 and r.api_event_time and r.squawk in ("7500", "7600", "7700"):
            groups[r.icao24, r.squawk].append(r)
    want = set()
    for key, own in groups.items():
        own.sort(key=lambda r: (r.api_event_time, r.msg_offset))
        times = {r.api_event_time for r in own}
        names = [r.callsign for r in own if r.callsign is not None]
        places = [(r.latitude, r.longitude, r.baro_altitude) for r in own if None not in (r.latitude, r.longitude)]
        want.add((*key, min(times), max(times), len(times), names[-1] if names else None, *(places[-1] if places else [None] * 3)))
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_emergency_codes(spark, folder):
    want = emergencies(r for _, r in log_rows(spark, folder))
    assert {tuple(r) for r in streams.emergency_codes_job(spark, folder).collect()} == want


def history(messages):
    """Offsets and dates of the positions that are no copies."""
    want, seen = set(), set()
    for message, r in messages:
        if (message.key, message.value) not in seen and None not in (r.icao24, r.api_event_time, r.latitude, r.longitude):
            want.add((r.api_event_time.date(), r.msg_offset))
        seen.add((message.key, message.value))
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_position_history(spark, folder):
    got = streams.position_history_job(spark, folder).select("event_date", "msg_offset").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == history(log_rows(spark, folder))


def test_parts_of_a_log_give_the_tables_of_the_whole(spark, scratch_dir):
    """Made-up messages: a copy arrives in a later part, one part is late, one holds nothing of use."""
    day = ["2026-03-02T10:00:00+00:00", "2026-03-03T10:00:00+00:00", "2026-03-02T09:00:00+00:00"]
    first = record(api_time_utc=day[0], squawk="7700")
    parts = [
        [first, record(icao24="ddd444", api_time_utc=day[0]), first],
        [first, record(api_time_utc=day[1], squawk="7700", latitude=None, callsign=None)],
        ["not json", None],
        [record(api_time_utc=day[2], squawk="7700", callsign="TST0", latitude=1.0), first],
    ]
    landed, table, codes = (f"{scratch_dir}/{name}" for name in ("landed", "table", "codes"))
    files = []
    for number, part in enumerate(parts):
        messages_df(spark, part, start_offset=10 * number).coalesce(1).write.mode("append").parquet(landed)
        for _ in range(2):
            stream = stream_message_folder(spark, landed)
            jobs.run_to_end(jobs.start_position_history_job(stream, table, f"{scratch_dir}/a", available_now=True))
            jobs.run_to_end(jobs.start_emergency_codes_job(stream, codes, f"{scratch_dir}/seen", f"{scratch_dir}/b", available_now=True))
        files.append({os.path.join(at, f) for at, _, names in os.walk(table) for f in names if f.endswith(".parquet")})
    rows = read_result_table(spark, table, POSITION_HISTORY_SCHEMA).orderBy("msg_offset").collect()
    assert [(str(r.event_date), r.msg_offset) for r in rows] == [("2026-03-02", 0), ("2026-03-02", 1), ("2026-03-02", 30)]
    assert files[0] == files[1] == files[2] < files[3]
    (row,) = latest_version(read_result_table(spark, codes, EMERGENCY_SCHEMA, partitions=("version",))).collect()
    assert (row.observations, row.callsign, row.latitude) == (3, "TST1", 10.0)
    assert (row.first_seen.hour, row.last_seen.day) == (9, 3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_poll_archive_holds_every_state(spark, folder):
    want = ingest.normalize_states(spark, folder).withColumn("line_no", F.col("state_index") + 1)
    got = ingest.poll_archive_job(spark, folder).drop("ingested_at_utc")
    want = want.select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()


def distance(a, b):
    """Metres between two states, by the angle between their vectors."""

    def vector(r):
        lat, lon = math.radians(r.latitude), math.radians(r.longitude)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 6_371_000 * 2 * math.asin(min(1.0, math.dist(vector(a), vector(b)) / 2))


def check_neighbours(states, result):
    polls = defaultdict(dict)
    for r in states:
        if r.icao24 is not None and r.on_ground is False and None not in (r.latitude, r.longitude):
            if abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
                polls[r.poll_id][r.state_index] = r
    assert sorted((r.poll_id, r.state_index) for r in result) == sorted((p, i) for p, own in polls.items() for i in own)
    for r in result:
        own = polls[r.poll_id]
        others = [(distance(own[r.state_index], o), i) for i, o in own.items() if o.icao24 != r.icao24]
        if not others:
            assert (r.neighbour_icao24, r.distance_m, r.altitude_gap_m) == (None, None, None)
            continue
        nearest = min(others)[0]
        assert math.isclose(r.distance_m, nearest, rel_tol=1e-6, abs_tol=1e-3)
        tied = [own[i] for d, i in sorted(others, key=lambda x: x[1]) if d <= nearest + 1e-3]
        assert r.neighbour_icao24 == tied[0].icao24
        heights = own[r.state_index].baro_altitude, tied[0].baro_altitude
        assert r.altitude_gap_m == (None if None in heights else abs(heights[0] - heights[1]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_aircraft(spark, folder):
    check_neighbours(ingest.normalize_states(spark, folder).collect(), ingest.nearest_aircraft(spark, folder).collect())


def test_nearest_aircraft_on_the_whole_globe(spark):
    """Made-up positions: across the meridian of 180 degrees, near a pole, equal places, and one aircraft alone."""
    places = [
        (1, 0, "a", 10.0, 179.99), (1, 1, "b", 10.0, -179.99), (1, 2, "c", 10.5, 179.99),
        (1, 3, "d", 89.9, 0.0), (1, 4, "e", 89.9, 180.0), (1, 5, "f", 88.0, 0.0),
        (1, 6, "g", -5.0, 5.0), (1, 7, "h", -5.0, 5.0), (1, 8, "i", -5.0, 5.0), (1, 9, "g", -5.0, 5.0),
        (2, 0, "a", 1.0, 1.0), (2, 1, "a", 1.0, 1.0),
    ]
    states = spark.createDataFrame(
        [(*p, None if p[1] == 2 else 100.0 * p[1], False) for p in places],
        "poll_id long, state_index int, icao24 string, latitude double, longitude double, baro_altitude double, on_ground boolean",
    )
    check_neighbours(states.collect(), nearest_aircraft(states).collect())
    assert nearest_aircraft(states.limit(0)).isEmpty()
