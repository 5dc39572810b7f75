"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, to_col

# Mean radius of the Earth in kilometres.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(to_col(lat1)), F.radians(to_col(lat2))
    dp = p2 - p1
    dl = F.radians(to_col(lon2)) - F.radians(to_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def grid_cell(degrees: ColumnOrName, cell_degrees: float) -> Column:
    """South or west edge of the ``cell_degrees`` grid cell holding a coordinate."""
    return F.floor(to_col(degrees) / F.lit(cell_degrees)) * F.lit(cell_degrees)
