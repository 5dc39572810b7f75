"""An archive of polls at a named place: raw snapshots next to their normalised records, as JSON lines.

Every run adds a folder ``run=N`` to ``snapshots`` and to ``records``. The newest
run that holds a poll replaces what earlier runs archived of it, so readers see
each poll once. Records are written first: a run that broke off has no snapshots
and does not count.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import INT, LONG, RECORD_COLUMNS, RECORD_SCHEMA, POLL_SNAPSHOT_SCHEMA, with_field


def write_poll_archive(polls: DataFrame, records: DataFrame, place: str) -> None:
    """Archive ``polls`` and their ``records`` (with ``poll_id`` and ``line_no``) at ``place``, null fields written out."""
    run = time.time_ns()
    for name, rows in {"records": records.select("poll_id", "line_no", *RECORD_COLUMNS), "snapshots": polls}.items():
        rows.write.option("ignoreNullFields", False).json(f"{place}/{name}/run={run}")


def read_archived_snapshots(spark: SparkSession, place: str) -> DataFrame:
    """The newest raw snapshot of every archived poll."""
    return _newest(spark, place, "snapshots", POLL_SNAPSHOT_SCHEMA)


def read_archived_records(spark: SparkSession, place: str) -> DataFrame:
    """The records of the newest snapshot of every archived poll, one row per line."""
    schema = with_field(with_field(RECORD_SCHEMA, "poll_id", LONG), "line_no", INT)
    return _newest(spark, place, "records", schema).select("poll_id", "line_no", *RECORD_COLUMNS)


def _newest(spark: SparkSession, place: str, name: str, schema) -> DataFrame:
    def archived(name: str, schema) -> DataFrame:
        return spark.read.schema(with_field(schema, "run", LONG)).json(f"{place}/{name}")

    runs = archived("snapshots", POLL_SNAPSHOT_SCHEMA).groupBy("poll_id").agg(F.max("run").alias("run"))
    return archived(name, schema).join(runs, ["poll_id", "run"]).select(*schema.fieldNames())
