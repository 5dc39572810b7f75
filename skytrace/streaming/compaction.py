"""Merging the many small files that the stream jobs append into few files for each event date.

A compacted table is a folder with three parts. ``rows/run=N/event_date=D`` holds
data, ``sources/run=N`` the stream's files that are in it, and ``contents/run=N``
which run holds each date. The contents are written last, so readers see a run
whole or not at all, and a run that breaks off is never seen. Dates without new
rows keep the files that they have. One compaction of a table runs at a time.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import with_field
from ..sources.exports import newest_finished
from ..sources.results import read_result_table

#: A date gets a further file only where one would exceed this.
FILE_BYTES = 128 << 20
_CONTENTS = "event_date date, run long, row_count long"


def _contents(spark: SparkSession, place: str) -> tuple[int | None, list]:
    """Number of the newest finished run and, for each date, the run that holds it."""
    newest = newest_finished(spark, f"{place}/contents", "run")
    return (newest[0], spark.read.schema(_CONTENTS).parquet(newest[1]).collect()) if newest else (None, [])


def _rows(spark: SparkSession, place: str, schema: T.StructType, dates: list) -> DataFrame:
    """The compacted rows of ``dates``, which come from the contents; other files are not read."""
    full = with_field(with_field(schema, "run", T.LongType()), "event_date", T.DateType())
    if not dates:
        return spark.createDataFrame([], full)
    holds = [(F.col("run") == d.run) & F.col("event_date").eqNullSafe(F.lit(d.event_date).cast("date")) for d in dates]
    return spark.read.schema(full).parquet(f"{place}/rows").where(reduce(Column.__or__, holds))


def read_compacted(spark: SparkSession, place: str, schema: T.StructType) -> DataFrame:
    """The rows of a compacted table with their ``event_date``; none before its first compaction."""
    place = place.rstrip("/")
    return _rows(spark, place, schema, _contents(spark, place)[1]).select(*schema.fieldNames(), "event_date")


def compact(
    spark: SparkSession, output: str, place: str, schema: T.StructType, time_col: str = "api_event_time", file_bytes: int = FILE_BYTES
) -> None:
    """Bring what a stream job has added to ``output`` into the compacted table at ``place``.

    Only files that the stream has committed since the last compaction are read,
    and only the dates of their rows are written anew. Equal rows all stay. Raises
    ``RuntimeError``, and leaves the table as it was, when a date would lose or
    repeat a row.
    """
    place = place.rstrip("/")
    last, dates = _contents(spark, place)
    taken = {r.file for r in spark.read.parquet(f"{place}/sources/run={last}").collect()} if last else set()
    files = read_result_table(spark, output, schema).inputFiles()
    new_files = [f for f in files if f not in taken]
    if not new_files:
        return

    event_date = F.to_date(F.col(time_col)).alias("event_date")
    origin = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"), F.col("_metadata.row_index").alias("_row")]
    added = spark.read.schema(schema).parquet(*new_files).select(*schema.fieldNames(), event_date, *origin)
    touched = {r.event_date for r in added.select("event_date").distinct().collect()}
    held = [d for d in dates if d.event_date in touched]
    merged = added
    if held:
        merged = added.unionByName(_rows(spark, place, schema, held).select(*schema.fieldNames(), "event_date", *origin))

    # A date's share of each file tells how large it will be. There is one row for each date.
    by_file = merged.groupBy("_file", "_size", "event_date").agg(F.count("*").alias("n"))
    per_row = by_file.groupBy("_file").agg((F.max("_size") / F.sum("n")).alias("per_row"))
    sizes = by_file.join(per_row, "_file").groupBy("event_date").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("per_row")).alias("size"))
    layout, first = [], 0
    for date in sizes.collect():
        count = max(1, -int(-date["size"] // file_bytes))
        layout.append((date.event_date, first, count, date.n))
        first += count
    if not layout:
        return _finish(spark, place, time.time_ns(), files, dates)

    # The file of a row follows from where the row lies, so a task that runs again deals its rows out as before.
    places = spark.createDataFrame(layout, "of_date date, first int, files int, n long")
    file_no = F.col("first") + F.pmod(F.xxhash64("_file", "_row"), F.col("files")).cast("int")
    run = time.time_ns()
    (
        merged.join(F.broadcast(places), F.col("event_date").eqNullSafe(F.col("of_date")))
        .repartitionById(first, file_no)
        .select(*schema.fieldNames(), "event_date")
        .write.partitionBy("event_date")
        .parquet(f"{place}/rows/run={run}")
    )

    written = [T.Row(event_date=d, run=run, row_count=n) for d, _, _, n in layout]
    found = _rows(spark, place, schema, written).groupBy("event_date").count().collect()
    if {(r.event_date, r["count"]) for r in found} != {(d.event_date, d.row_count) for d in written}:
        raise RuntimeError(f"the compacted files of run {run} at {place} do not hold the rows that they were made from")
    _finish(spark, place, run, files, [d for d in dates if d.event_date not in touched] + written)


def _finish(spark: SparkSession, place: str, run: int, files: list[str], dates: list) -> None:
    """Record the stream's files that are taken in, then let readers see the run."""
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{place}/sources/run={run}")
    contents = spark.createDataFrame([(d.event_date, d.run, d.row_count) for d in dates], _CONTENTS)
    contents.coalesce(1).write.parquet(f"{place}/contents/run={run}")


def compacted_dates(table: DataFrame, time_col: str = "api_event_time") -> DataFrame:
    """What a compacted table holds for each date."""
    return table.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("icao24").alias("aircraft"),
        F.min(time_col).alias("first_event_time"),
        F.max(time_col).alias("last_event_time"),
    )
