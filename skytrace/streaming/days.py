"""Stream tables divided by day, of which a batch renews only the days that it touches.

Each batch writes whole days under its own ``batch_id``. Readers take every day from
the newest batch that wrote it, and a retried batch replaces its earlier attempt.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_day(time: str | Column) -> Column:
    """Number of the UTC day since 1970-01-01 that holds an instant."""
    return F.floor(F.unix_seconds(time) / 86400)


def on_days(table: DataFrame, days: Iterable[int | None]) -> DataFrame:
    """The rows of the given days; files of other days are not read. ``None`` stands for rows without a day."""
    days = set(days)
    wanted = F.col("day").isin([day for day in days if day is not None])
    return table.where(wanted | F.col("day").isNull() if None in days else wanted)


def newest_days(table: DataFrame) -> DataFrame:
    """Every day as the newest batch that wrote it left it."""
    newest = table.groupBy(F.col("day").alias("of_day")).agg(F.max("batch_id").alias("newest"))
    same = F.col("day").eqNullSafe(F.col("of_day")) & (F.col("batch_id") == F.col("newest"))
    return table.join(newest, same).select(*table.columns)
