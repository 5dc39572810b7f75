"""Tables stored in one folder as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A glob naming the same table, so that a file stream accepts a single file too."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a folder; with ``schema``, only its columns are read."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
