"""Sinks of the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def require_own_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse to start a job on a new checkpoint when its output folder holds data already.

    Batches are numbered from 0 on a new checkpoint and written under their
    number, so they would replace the rows of an earlier job.
    """

    def files(path: str) -> bool:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return system.exists(at) and len(system.listStatus(at)) > 0

    if files(output) and not files(f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{output} holds the output of another checkpoint than {checkpoint}; give this job a folder of its own")


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None = None) -> DataStreamWriter:
    """Drain what is available and stop, or run batches continuously."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def write_batch_partition(df: DataFrame, output_path: str, batch_id: int, divided_by: tuple[str, ...] = ()) -> DataFrame:
    """Write one micro-batch's rows under ``batch_id=N``, replacing an earlier attempt.

    A retried batch rewrites the same folder, so the table never holds a
    batch twice. Readers recover ``batch_id`` as a partition column, and below it
    the columns in ``divided_by``. Returns the rows as written.
    """
    path = f"{output_path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").partitionBy(*divided_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, table_path: str, version: int) -> None:
    """Write a full copy of a small table as ``version=N``; a retry rewrites it."""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={version}")


def print_sample(batch: DataFrame, batch_id: int, num_rows: int = 20) -> None:
    """Print up to ``num_rows`` untruncated rows of a batch.

    Only ``num_rows + 1`` rows reach the driver, however large the batch.
    """
    print("-------------------------------------------")
    print(f"Batch: {batch_id}")
    print("-------------------------------------------")
    batch.show(num_rows, truncate=False)


def aggregate_and_write(
    transform: Callable[[DataFrame], DataFrame], output_path: str
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler: aggregate the batch on its own and write it under its id.

    The aggregate is persisted so the emptiness test and the write share one
    computation; an empty result writes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch).persist()
        try:
            if not result.isEmpty():
                write_batch_partition(result, output_path, batch_id)
        finally:
            result.unpersist()

    return handle


def latest_version(table: DataFrame) -> DataFrame:
    """The rows of the newest ``version`` of a versioned table, without that column."""
    newest = table.select(F.max("version")).scalar()
    return table.where(F.col("version") == newest).drop("version")
