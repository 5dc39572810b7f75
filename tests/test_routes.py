"""Airfields and the flights between them, against comparing all pairs of movements."""

from __future__ import annotations

import os
from collections import defaultdict
from math import isclose

import numpy as np

from skytrace.operators.routes import airfields
from skytrace.plans import telemetry
from skytrace.plans.common import parsed_log

RADIUS_M = 6_371_000


def plain_airfields(places):
    """``places``: offset to position. The smallest offset that each can reach in steps of at most 5 km."""
    offsets = np.array(sorted(places))
    lat, lon = np.radians(np.array([places[o] for o in offsets], dtype=float).reshape(-1, 2)).T
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    linked = 2 * RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(h))) <= 5000
    roots = offsets.copy()
    while True:
        lower = np.where(linked, roots, offsets.max(initial=0)).min(axis=1, initial=offsets.max(initial=0))
        if (lower == roots).all():
            return dict(zip(offsets.tolist(), roots.tolist()))
        roots = lower


def test_airfields_are_the_same_as_by_comparing_all_pairs(spark):
    # Made up: dense fields about 5 km apart, a chain across the date line, a pole, and repeated positions.
    rng = np.random.default_rng(11)
    centres = [(10, 20), (10.051, 20), (10, 20.06), (-33, 150), (89.99, 0), (89.99, 180)]
    places = [(a + rng.normal(0, 0.002), b + rng.normal(0, 0.002)) for a, b in centres for _ in range(60)]
    places += [(0.0, 179.9 + 0.04 * i if i < 3 else -180.1 + 0.04 * i) for i in range(8)] + places[:20]
    places = dict(enumerate(((float(a), float(b)) for a, b in rng.permutation(places)), 1000))
    rows = spark.createDataFrame([(o, *p) for o, p in places.items()], "msg_offset long, latitude double, longitude double")
    assert {r.msg_offset: r.airfield for r in airfields(rows).collect()} == plain_airfields(places)
    assert airfields(rows.limit(0)).collect() == []


def test_route_traffic_agrees_with_a_plain_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = defaultdict(dict)
    for r in sorted(parsed_log(spark, folder, carry=("msg_offset",)).collect(), key=lambda r: r.msg_offset):
        if r.icao24 and r.api_event_time and r.on_ground is not None:
            lines[r.icao24].setdefault(r.api_event_time, r)
    places, flights = {}, []
    for aircraft, seen in lines.items():
        line = [seen[t] for t in sorted(seen)]
        moves = [r for before, r in zip(line, line[1:]) if r.on_ground != before.on_ground]
        places |= {r.msg_offset: (r.latitude, r.longitude) for r in moves if r.latitude is not None and r.longitude is not None}
        flights += [(aircraft, a, b) for a, b in zip(moves, moves[1:]) if b.on_ground]
    field, expected = plain_airfields(places), defaultdict(list)
    for aircraft, a, b in flights:
        if a.msg_offset in field and b.msg_offset in field:
            ends = field[a.msg_offset], field[b.msg_offset]
            expected[ends].append((aircraft, (b.api_event_time - a.api_event_time).total_seconds()))
    found = {(r.from_airfield, r.to_airfield): r for r in telemetry.route_traffic_report(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for ends, r in found.items():
        flown = expected[ends]
        assert (r.flights, r.aircraft) == (len(flown), len({aircraft for aircraft, _ in flown}))
        assert isclose(r.mean_duration_seconds, sum(s for _, s in flown) / len(flown))
        assert ((r.from_latitude, r.from_longitude), (r.to_latitude, r.to_longitude)) == tuple(places[e] for e in ends)
