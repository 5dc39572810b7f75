"""Separation of traffic: the nearest other aircraft of each one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SPHERE_RADIUS_M = 6_371_000
#: Metres by which rounding may misjudge a distance.
_SLACK_M = 1e-3
_RESULT = "poll_id long, state_index int, icao24 string, neighbour_icao24 string, distance_m double, altitude_gap_m double"


def _distance_m(lat: np.ndarray, lon: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between points ``a`` and ``b``; latitudes in radians, longitudes in degrees.

    Both names of the 180th meridian are the same place, exactly.
    """
    apart = np.abs(lon[b] - lon[a])
    apart = np.radians(np.where(apart > 180, 360 - apart, apart))
    h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin(apart / 2) ** 2
    return 2 * SPHERE_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def _neighbours(poll: pd.DataFrame) -> pd.DataFrame:
    """The nearest other aircraft of every row of one poll.

    Rows are ordered by latitude and compared with the next one to the north and
    south, then the second next, and so on. A row is done when the latitudes
    alone are further apart than its best neighbour, so few pairs are measured,
    and the memory needed stays in proportion to the poll.
    """
    poll = poll.sort_values(["latitude", "state_index"], ignore_index=True)
    size = len(poll)
    lat, lon = np.radians(poll["latitude"].to_numpy()), poll["longitude"].to_numpy()
    aircraft, index = pd.factorize(poll["icao24"])[0], poll["state_index"].to_numpy()
    best, chosen = np.full(size, np.inf), np.full(size, -1)
    for side in (1, -1):
        rows = np.arange(size)
        for step in range(1, size):
            rows = rows[(rows + side * step >= 0) & (rows + side * step < size)]
            rows = rows[np.abs(lat[rows + side * step] - lat[rows]) * SPHERE_RADIUS_M <= best[rows] + _SLACK_M]
            if not len(rows):
                break
            others = rows + side * step
            distance = _distance_m(lat, lon, rows, others)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (index[others] < index[chosen[rows]]))
            nearer &= aircraft[rows] != aircraft[others]
            best[rows[nearer]], chosen[rows[nearer]] = distance[nearer], others[nearer]
    alone = chosen < 0
    altitude = poll["baro_altitude"].to_numpy(dtype=float)
    return pd.DataFrame(
        {
            "poll_id": poll["poll_id"],
            "state_index": index,
            "icao24": poll["icao24"],
            "neighbour_icao24": np.where(alone, None, poll["icao24"].to_numpy(dtype=object)[chosen]),
            "distance_m": np.where(alone, np.nan, best),
            "altitude_gap_m": np.where(alone, np.nan, np.abs(altitude - altitude[chosen])),
        }
    )


def nearest_aircraft(states: DataFrame) -> DataFrame:
    """For every airborne positioned state of each poll, the nearest state of another aircraft in that poll.

    A poll is one response of the service and arrives as one row, so it fits a
    task. States without a neighbour keep their row.
    """
    candidates = states.where(
        "icao24 is not null and on_ground = false and latitude between -90 and 90 and longitude between -180 and 180"
    ).select("poll_id", "state_index", "icao24", "latitude", "longitude", "baro_altitude")
    return candidates.groupBy("poll_id").applyInPandas(_neighbours, _RESULT)
