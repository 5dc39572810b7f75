"""Tracks of aircraft: positions that cannot be right, and lines with no more points than a map needs."""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .separation import SPHERE_RADIUS_M

#: No aircraft in the feed covers ground faster than this.
MAX_SPEED_MPS = 400.0
TOLERANCE_M = 100.0

_IMPLAUSIBLE = (
    "msg_offset long, icao24 string, time_position long, latitude double, longitude double, "
    "plausible_time long, distance_m double, required_speed_mps double"
)


def _distance_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(radians, (lat1, lon1, lat2, lon2))
    h = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * SPHERE_RADIUS_M * asin(min(1.0, sqrt(h)))


def implausible_positions(observations: DataFrame, max_speed_mps: float = MAX_SPEED_MPS) -> DataFrame:
    """Observations that their aircraft cannot have reached from its latest plausible one at ``max_speed_mps``.

    ``observations`` carry ``msg_offset, icao24, time_position, latitude,
    longitude``. Those of one aircraft and second count as one, the first by
    offset. An aircraft's first observation is plausible, and implausible ones are
    never measured from.

    Each judgement depends on the one before, so an aircraft is followed in order
    of time. Its rows are merged to one a second before they move, then sorted by
    Spark and read as a stream, of which a task holds one batch and one position.
    """
    seconds = observations.groupBy("icao24", "time_position").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("latitude", "msg_offset").alias("latitude"),
        F.min_by("longitude", "msg_offset").alias("longitude"),
    )
    columns = ["msg_offset", "icao24", "time_position", "latitude", "longitude"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aircraft, time, lat, lon = None, 0, 0.0, 0.0
        for batch in batches:
            found = []
            for row in zip(*(batch[c].tolist() for c in columns)):
                _, name, now, here_lat, here_lon = row
                if name == aircraft:
                    distance = _distance_m(lat, lon, here_lat, here_lon)
                    speed = distance / (now - time)
                    if speed > max_speed_mps:
                        found.append((*row, time, distance, speed))
                        continue
                aircraft, time, lat, lon = name, now, here_lat, here_lon
            yield pd.DataFrame(found, columns=[c.split()[0] for c in _IMPLAUSIBLE.split(", ")])

    in_order = seconds.select(*columns).repartition("icao24").sortWithinPartitions("icao24", "time_position")
    return in_order.mapInPandas(judge, _IMPLAUSIBLE)


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _from_arc_m(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of unit vectors from the shorter great-circle arc between ``a`` and ``b``, ends included."""
    to_a, to_b = points - a, points - b
    chord = np.sqrt(np.minimum((to_a**2).sum(axis=1), (to_b**2).sum(axis=1)))
    distance = 2 * np.arcsin(np.minimum(1.0, chord / 2))
    normal = np.cross(a - b, a + b)
    length = np.linalg.norm(normal)
    if length > 0:
        normal /= length
        beside = (points @ np.cross(normal, a) > 0) & (points @ np.cross(b, normal) > 0)
        distance = np.where(beside, np.arcsin(np.minimum(1.0, np.abs(to_a @ normal))), distance)
    return distance * SPHERE_RADIUS_M


def kept_points(lat: np.ndarray, lon: np.ndarray, tolerance_m: float = TOLERANCE_M) -> np.ndarray:
    """Which points of a line to keep so that no other is more than ``tolerance_m`` from the arc that passes it.

    Both ends are kept. Between two kept neighbours the point farthest from their
    arc is kept too if it is too far, the earliest among equally far ones.
    """
    if len(lat) <= 2:
        return np.ones(len(lat), dtype=bool)
    points = _on_sphere(lat, lon)
    keep = np.zeros(len(points), dtype=bool)
    keep[[0, -1]] = True
    stretches = [(0, len(points) - 1)]
    while stretches:
        first, last = stretches.pop()
        if last - first > 1:
            distance = _from_arc_m(points[first + 1 : last], points[first], points[last])
            farthest = int(np.argmax(distance))
            if distance[farthest] > tolerance_m:
                middle = first + 1 + farthest
                keep[middle] = True
                stretches += [(first, middle), (middle, last)]
    return keep


def simplified_tracks(instants: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """The instants of every flight that keep its line within ``tolerance_m`` of the full track, numbered from 1.

    ``instants`` have ``icao24, flight_start, contact_time, latitude, longitude,
    baro_altitude``, one row for each time; a flight starts with its first. Flights
    are read one after another, and a task holds one batch and one flight. A flight's
    size is bounded by its duration, not by the number of messages: contact times
    are whole seconds, so a day in the air has at most 86,400 instants.
    """
    result = (
        "icao24 string, flight_start timestamp, point_no int, contact_time timestamp, "
        "latitude double, longitude double, baro_altitude double"
    )
    columns = [c.split()[0] for c in result.split(", ")]

    def reduced(flights: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        lat, lon = (flights[c].to_numpy() for c in ("latitude", "longitude"))
        kept = [kept_points(lat[a:b], lon[a:b], tolerance_m) for a, b in zip(starts, [*starts[1:], len(lat)])]
        numbers = np.concatenate([np.arange(1, k.sum() + 1, dtype=np.int32) for k in kept])
        points = flights.filter(pa.array(np.concatenate(kept)))
        yield from points.append_column("point_no", pa.array(numbers)).select(columns).to_batches()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_flight = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if open_flight is not None:
                rows = pa.concat_tables([open_flight, rows])
            start, time = (rows[c].cast(pa.int64()).to_numpy() for c in ("flight_start", "contact_time"))
            starts = np.flatnonzero(start == time)
            if len(starts) > 1:
                yield from reduced(rows.slice(0, starts[-1]), starts[:-1])
            open_flight = rows.slice(starts[-1]) if len(starts) else None
        if open_flight is not None:
            yield from reduced(open_flight, np.array([0]))

    flights = instants.select([c for c in columns if c != "point_no"]).repartition("icao24", "flight_start")
    return flights.sortWithinPartitions("icao24", "flight_start", "contact_time").mapInArrow(reduce, result)
