"""Exports at a named place, of which readers see the newest whole one.

Every run writes a folder ``run=N`` of its own, so readers keep a complete export
while the next is written, and a run that breaks off leaves the earlier one in force.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_export(rows: DataFrame, place: str) -> None:
    """Export ``rows`` at ``place`` as JSON lines, null fields written out; it replaces earlier exports for readers."""
    rows.write.option("ignoreNullFields", False).json(f"{place.rstrip('/')}/run={time.time_ns()}")


def newest_finished(spark: SparkSession, place: str, kind: str) -> tuple[int, str] | None:
    """Number and path of the newest folder ``kind=N`` at ``place`` that was written to its end; None if there is none."""
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place.rstrip('/')}/{kind}=*/_SUCCESS")
    found = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished)
    folders = [status.getPath().getParent() for status in found or []]
    return max(((int(f.getName().removeprefix(f"{kind}=")), f.toString()) for f in folders), default=None)


def read_newest_export(spark: SparkSession, place: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest finished export at ``place``; none when there is no export yet."""
    newest = newest_finished(spark, place, "run")
    return spark.read.schema(schema).json(newest[1]) if newest else spark.createDataFrame([], schema)
