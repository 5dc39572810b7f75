"""Checks on the message log: repeated messages and late observations, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from conftest import record
from skytrace.operators.quality import duplicate_messages, late_observations
from skytrace.schemas import MESSAGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def log_rows(pairs):
    """Message-log rows from (key, value) byte pairs, at offsets 100, 101, ..."""
    return [(100 + i, i % 3, k, v, T0 + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(pairs)]


def brute_force_copies(rows):
    groups = defaultdict(list)
    for offset, _, key, value, _ in rows:
        groups[(key, value)].append(offset)
    found = [
        (key.decode() if key is not None else None, min(o), max(o), len(o))
        for (key, _), o in groups.items()
        if len(o) >= 2
    ]
    return sorted(found, key=by_first_offset)


def by_first_offset(group):
    return group[1]


def odd_pairs():
    # Made-up messages: exact copies, a copy under another key, values one byte apart,
    # null keys and values, empty values.
    a = json.dumps(record(icao24="a00001")).encode()
    a_later = json.dumps(record(icao24="a00001", ingested_at_utc="2026-03-02T00:00:01.000002+00:00")).encode()
    b = json.dumps(record(icao24="b00002", velocity=float("nan")), allow_nan=True).encode()
    return [
        (b"a00001", a),
        (b"a00001", a),
        (b"a00001", a_later),
        (b"b00002", a),
        (b"a00001", a),
        (b"b00002", b),
        (b"b00002", b),
        (None, b),
        (None, b),
        (b"c00003", None),
        (b"c00003", None),
        (b"c00003", b""),
        (b"c00003", b""),
        (b"d00004", b"x"),
        (b"d00004", b"y"),
        (None, None),
    ]


def test_duplicates_match_brute_force(spark):
    rows = log_rows(odd_pairs())
    log = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).repartition(4)
    got = sorted((tuple(r) for r in duplicate_messages(log).collect()), key=by_first_offset)
    assert got == brute_force_copies(rows)


def test_duplicates_of_many_random_messages(spark):
    rng = random.Random(7)
    # Made-up values drawn from a small pool so that many repeat, some under several keys.
    pool = [json.dumps({"n": n, "pad": "x" * rng.randint(0, 40)}).encode() for n in range(60)]
    keys = [b"k1", b"k2", b"k3", None]
    rows = log_rows([(rng.choice(keys), rng.choice(pool)) for _ in range(2000)])
    log = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).repartition(8)
    got = sorted((tuple(r) for r in duplicate_messages(log).collect()), key=by_first_offset)
    assert got == brute_force_copies(rows)


def test_duplicates_shuffle_no_values(spark):
    log = spark.createDataFrame(log_rows(odd_pairs()), MESSAGE_LOG_SCHEMA)
    plan = duplicate_messages(log)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "value#" not in shuffles[0]
    assert "keys=[key#" in plan and "keys=[key#, value#" not in plan


def brute_force_late(rows, delay):
    out, newest = [], None
    for offset, icao24, country, event in sorted(rows):
        if newest is not None and event is not None and (newest - event).total_seconds() > delay:
            out.append((offset, icao24, event, newest))
        if event is not None and (newest is None or event > newest):
            newest = event
    return sorted(out)


@pytest.mark.parametrize("max_blocks", [1, 3, 1000])
def test_late_observations_across_blocks(spark, max_blocks):
    rng = random.Random(max_blocks)
    # Made-up observations: event times wander forward with jumps back of up to five minutes,
    # offsets have gaps, and one row sits exactly at the two-minute delay.
    rows, clock, offset = [], 0, 0
    for i in range(400):
        offset += rng.choice([1, 1, 2, 7])
        clock += rng.randint(0, 20)
        event = clock - rng.choice([0, 0, 0, 30, 120, 121, 300])
        rows.append((offset, f"a{i % 9:05d}", "Testland", T0 + dt.timedelta(seconds=max(event, 0))))
    df = spark.createDataFrame(rows, "msg_offset long, icao24 string, origin_country string, api_event_time timestamp")
    low, high = rows[0][0], rows[-1][0]
    got = late_observations(df.repartition(5), (low, high), 120, max_blocks=max_blocks)
    got = sorted((r.msg_offset, r.icao24, r.api_event_time, r.max_prior_event_time) for r in got.collect())
    assert got == brute_force_late(rows, 120)
    assert got, "the made-up log must hold late rows"
