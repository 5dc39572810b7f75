"""Registry lookups, ground changes, country spellings and the published feeds, against plain Python or other queries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytrace.plans import ingest, streams, telemetry

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.001", "odd")]


def positioned(r):
    return r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180


def parsed(spark, folder):
    return telemetry.parsed_log(spark, folder, carry=("msg_offset",)).orderBy("msg_offset").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_takeoffs_and_landings(spark, folder):
    first = {}
    for r in parsed(spark, folder):
        if r.icao24 and r.api_event_time is not None and r.on_ground is not None:
            first.setdefault((r.icao24, r.api_event_time), r)
    want, last = [], {}
    for (aircraft, time), r in sorted(first.items()):
        before = last.get(aircraft)
        if before and before[1] != r.on_ground:
            want.append((aircraft, time, "LANDING" if r.on_ground else "TAKEOFF", before[0], r.callsign))
        last[aircraft] = (time, r.on_ground)
    got = sorted(tuple(r)[:5] for r in telemetry.takeoffs_and_landings(spark, folder).collect())
    assert got == sorted(want) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleets_use_the_entry_in_force(spark, folder):
    entries = spark.read.parquet(f"{folder}/aircraft_registry.parquet").collect()
    counts = Counter()
    for r in parsed(spark, folder):
        if r.icao24 is not None and r.on_ground is False:
            held = [e for e in entries if r.api_event_time and e.icao24.strip().lower() == r.icao24.strip().lower() and e.valid_from <= r.api_event_time]
            entry = max(held, key=lambda e: (e.valid_from, e.entry_id), default=None)
            counts[(entry and entry.operator) or "Unknown", (entry and entry.aircraft_type) or "Unknown"] += 1
    report = telemetry.fleet_alert_report(spark, folder).collect()
    assert {(r.operator, r.aircraft_type): r.observations for r in report} == counts
    assert sum(r.low_altitude_alerts + r.high_speed_alerts for r in report) == telemetry.log_alerts(spark, folder).count()
    fleets = streams.fleet_summary_job(spark, folder).groupBy("window_start").agg(F.sum("observations"))
    countries = streams.country_summary_job(spark, folder).groupBy("window_start").agg(F.sum("aircraft_count"))
    assert sorted(fleets.collect()) == sorted(countries.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmatched_countries(spark, folder):
    listed = {r.country for r in spark.read.parquet(f"{folder}/country_regions.parquet").collect() if r.country is not None}
    seen = Counter(r.origin_country for r in telemetry.summarizable_states(spark, folder).collect())
    similar = {c: min((x for x in listed if x.strip(" ").lower() == c.strip(" ").lower()), default=None) for c in seen}
    want = {(c, n, similar[c]) for c, n in seen.items() if c not in listed}
    assert {tuple(r) for r in telemetry.unmatched_countries(spark, folder).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flights_by_contact_hold_every_observation_once(spark, folder):
    times = {}
    for r in parsed(spark, folder):
        if r.icao24 and r.on_ground is False and r.last_contact_time and positioned(r):
            times.setdefault(r.icao24, []).append(r.last_contact_time)
    want = Counter()
    for aircraft, own in times.items():
        start = before = None
        for time in sorted(own):
            if before is None or time - before > dt.timedelta(minutes=10):
                start = time
            want[aircraft, start] += 1
            before = time
    flights = telemetry.flight_segments_by_contact(spark, folder).collect()
    assert {(r.icao24, r.flight_start): r.observations for r in flights} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_feed_keeps_the_newest_state(spark, folder):
    newest = {}
    for r in ingest.normalize_states(spark, folder).orderBy("poll_id", "state_index").collect():
        if None not in (r.icao24, r.api_time, r.latitude, r.longitude):
            order = (r.api_time, -(1 << 70) if r.last_contact is None else r.last_contact, r.poll_id, r.state_index)
            newest[r.icao24] = max(newest.get(r.icao24, ((),)), (order, r.callsign), key=lambda x: x[0])
    got = {r.icao24: r.callsign for r in streams.live_feed_job(spark, folder).collect()}
    assert got == {aircraft: callsign for aircraft, (_, callsign) in newest.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_counts_every_archived_observation(spark, folder):
    airborne = ingest.archive_scan(spark, folder).where("icao24 is not null and on_ground = false and origin_country is not null")
    airborne = airborne.where(F.try_to_timestamp("api_time_utc").isNotNull())
    listed = spark.read.parquet(f"{folder}/country_regions.parquet").where("country is not null").groupBy("country").count()
    expected = airborne.join(listed, F.col("origin_country") == F.col("country"), "left").agg(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert streams.archive_backfill_job(spark, folder).agg(F.sum("aircraft_count")).first()[0] == expected
