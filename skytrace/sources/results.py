"""Reading the Parquet folders that the jobs write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import with_field


def read_result_table(
    spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...] = ()
) -> DataFrame:
    """The committed rows of an output folder, with the declared columns.

    A folder written by a stream sink is read through its commit log, so files
    of unfinished batches are not seen; names starting with ``.`` or ``_`` are
    never data. A missing folder, or one without data yet, gives no rows with
    the same columns. ``partitions`` names integer partition columns (such as
    ``batch_id``) to return after the declared ones.
    """
    full = schema
    for name in partitions:
        full = with_field(full, name, T.LongType())
    try:
        return spark.read.schema(full).parquet(path).select(*full.fieldNames())
    except AnalysisException as err:
        condition = err.getCondition() if hasattr(err, "getCondition") else None
        if condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
