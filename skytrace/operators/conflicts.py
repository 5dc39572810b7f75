"""Conflict forecast: pairs of aircraft that come too close if both keep course, speed and altitude."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .separation import SPHERE_RADIUS_M

HORIZON_SECONDS = 1200
MIN_DISTANCE_M = 9260.0
MIN_ALTITUDE_GAP_M = 300.0
#: Pairs compared at once, which bounds the memory of a task.
_PAIRS = 1_000_000
#: Metres by which rounding may misjudge a distance.
_SLACK_M = 1e-3
#: Altitudes beyond this share the outermost bands.
_HIGHEST_M = 1e9
_RESULT = (
    "poll_id long, state_index int, other_state_index int, icao24 string, other_icao24 string, "
    "seconds_ahead int, distance_m double, altitude_gap_m double"
)


class _Tracks:
    """Aircraft that each move along a great circle at constant speed."""

    def __init__(self, states: pa.Table):
        lat, lon, track = (np.radians(states[c].to_numpy()) for c in ("latitude", "longitude", "true_track"))
        self.speed = np.abs(states["velocity"].to_numpy())
        self.rate = states["velocity"].to_numpy() / SPHERE_RADIUS_M
        self.start = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        north = np.stack([-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)], axis=1)
        east = np.stack([-np.sin(lon), np.cos(lon), np.zeros(len(lon))], axis=1)
        self.ahead = np.cos(track)[:, None] * north + np.sin(track)[:, None] * east

    def at(self, which: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        turned = (self.rate[which] * seconds)[:, None]
        return self.start[which] * np.cos(turned) + self.ahead[which] * np.sin(turned)

    def distance_m(self, a: np.ndarray, b: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        chord = np.linalg.norm(self.at(a, seconds) - self.at(b, seconds), axis=1)
        return 2 * SPHERE_RADIUS_M * np.arcsin(np.minimum(1.0, chord / 2))


def _first_conflicts(tracks: _Tracks, a: np.ndarray, b: np.ndarray, horizon: int, limit: float) -> tuple[np.ndarray, ...]:
    """The pairs that come closer than ``limit`` metres, the first second at which they do and their distance then.

    Two aircraft approach each other by the sum of their speeds at most. So a pair
    can skip all seconds in which that would not bring it within the limit, which
    settles most pairs at once and misses none.
    """
    found = []
    seconds = np.zeros(len(a))
    while len(a):
        distance = tracks.distance_m(a, b, seconds)
        near = distance < limit
        found.append((a[near], b[near], seconds[near], distance[near]))
        with np.errstate(divide="ignore", invalid="ignore"):
            safe = np.floor((distance - limit - _SLACK_M) / (tracks.speed[a] + tracks.speed[b]))
        seconds = seconds + np.maximum(safe, 1)
        going = ~near & (seconds <= horizon)
        a, b, seconds = a[going], b[going], seconds[going]
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (a, b, seconds, seconds)


def _group_starts(rows: pa.Table) -> np.ndarray:
    """Where each group of one poll and altitude band starts, in rows sorted by both; polls without an id are one."""
    keys = [k.to_numpy() for k in (rows["poll_id"].is_null(), rows["poll_id"].fill_null(0), rows["band"])]
    return np.flatnonzero(np.any([np.append(True, k[1:] != k[:-1]) for k in keys], axis=0))


def _pairs(starts: np.ndarray, above: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every row of a group's own band with each later row of the group, about ``_PAIRS`` at a time."""
    size = len(above)
    row = np.arange(size)
    ends = np.repeat(np.append(starts[1:], size), np.diff(np.append(starts, size)))
    later = np.where(above == 0, ends - row - 1, 0)
    before = np.append(0, np.cumsum(later))
    start = 0
    while start < size:
        stop = max(start + 1, int(np.searchsorted(before, before[start] + _PAIRS, side="right")) - 1)
        a = np.repeat(row[start:stop], later[start:stop])
        yield a, a + 1 + np.arange(before[start], before[stop]) - before[a]
        start = stop


def conflicts_of_groups(
    batches: Iterator[pa.RecordBatch], horizon_seconds: int, min_distance_m: float, min_altitude_gap_m: float
) -> Iterator[pa.RecordBatch]:
    """The conflicts in each group of one poll and altitude band, for states that come sorted by group.

    The groups of a batch are compared in one go, as most hold a few aircraft only.
    Of the rows read, the last group is kept until the next one starts.
    """

    def conflicts(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        tracks, aircraft = _Tracks(rows), pd.factorize(rows["icao24"].to_pandas())[0]
        altitude, index, above = (rows[c].to_numpy() for c in ("baro_altitude", "state_index", "above"))
        for a, b in _pairs(starts, above):
            possible = (aircraft[a] != aircraft[b]) & (np.abs(altitude[a] - altitude[b]) < min_altitude_gap_m)
            a, b, seconds, distance = _first_conflicts(tracks, a[possible], b[possible], horizon_seconds, min_distance_m)
            a, b = np.where(index[a] < index[b], a, b), np.where(index[a] < index[b], b, a)
            first, second = (rows.select(["poll_id", "state_index", "icao24"]).take(pa.array(x)) for x in (a, b))
            found = {
                "poll_id": first["poll_id"],
                "state_index": first["state_index"],
                "other_state_index": second["state_index"],
                "icao24": first["icao24"],
                "other_icao24": second["icao24"],
                "seconds_ahead": pa.array(seconds.astype(np.int32)),
                "distance_m": pa.array(distance),
                "altitude_gap_m": pa.array(np.abs(altitude[a] - altitude[b])),
            }
            yield from pa.table(found).to_batches()

    open_group = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if open_group is not None:
            rows = pa.concat_tables([open_group, rows])
        if len(rows):
            starts = _group_starts(rows)
            if len(starts) > 1:
                yield from conflicts(rows.slice(0, starts[-1]), starts[:-1])
            open_group = rows.slice(starts[-1])
    if open_group is not None:
        yield from conflicts(open_group, np.array([0]))


def conflict_forecast(
    states: DataFrame,
    horizon_seconds: int = HORIZON_SECONDS,
    min_distance_m: float = MIN_DISTANCE_M,
    min_altitude_gap_m: float = MIN_ALTITUDE_GAP_M,
) -> DataFrame:
    """Pairs of airborne aircraft of one poll that will lose separation, with the first second at which they do.

    A pair conflicts at a whole second when it is less than ``min_distance_m``
    apart along the ground and less than ``min_altitude_gap_m`` in barometric
    altitude. States without a finite altitude, speed or course are left out, as
    are positions outside the globe.

    Only aircraft of one altitude band and the next can conflict, so each band of
    a poll is a group of its own that also sees the band above.
    """
    finite = " and ".join(f"abs({c}) < double('Infinity')" for c in ("baro_altitude", "velocity", "true_track"))
    candidates = states.where("icao24 is not null and on_ground = false").where(
        f"latitude between -90 and 90 and longitude between -180 and 180 and {finite}"
    )
    altitude = F.least(F.greatest("baro_altitude", F.lit(-_HIGHEST_M)), F.lit(_HIGHEST_M))
    band = F.floor(altitude / min_altitude_gap_m)
    seen_from = F.inline(F.array(*[F.struct((band - up).alias("band"), F.lit(up).alias("above")) for up in (0, 1)]))
    columns = ("poll_id", "state_index", "icao24", "latitude", "longitude", "baro_altitude", "velocity", "true_track")

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return conflicts_of_groups(batches, horizon_seconds, min_distance_m, min_altitude_gap_m)

    groups = candidates.select(*columns, seen_from).repartition("poll_id", "band")
    return groups.sortWithinPartitions("poll_id", "band", "above", "state_index", "icao24").mapInArrow(forecast, _RESULT)
