"""Numeric expressions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, to_col


def nan_to_null(value: ColumnOrName) -> Column:
    """A double with NaN read as missing."""
    return F.nanvl(to_col(value), F.lit(None).cast("double"))


def speed_label(velocity: ColumnOrName) -> Column:
    """Speed to one decimal, halves to even, followed by `` m/s``; null reads as 0."""
    tenths = F.rint(F.coalesce(to_col(velocity), F.lit(0.0)) * 10) / 10
    return F.format_string("%.1f m/s", tenths)


def marker_size(velocity: ColumnOrName, low: float = 10.0, high: float = 350.0) -> Column:
    """Map marker size: the speed clamped to ``low..high``; null reads as ``low``."""
    v = F.coalesce(to_col(velocity).cast("double"), F.lit(low))
    return F.least(F.greatest(v, F.lit(low)), F.lit(high))
