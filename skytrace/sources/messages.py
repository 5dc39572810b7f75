"""The aircraft-state message log, as a batch table or as a stream.

Every form yields the columns of :data:`MESSAGE_LOG_SCHEMA`:
``msg_offset, msg_partition, key, value, broker_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..schemas import MESSAGE_LOG_SCHEMA
from .tables import read_table, stream_path

MESSAGE_TABLE = "state_messages"
LOG_PARTITIONS = "spark.skytrace.logPartitions"


def read_message_log(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The whole landed log as a batch DataFrame, read as it lies.

    ``partitions``, or else the session's setting ``spark.skytrace.logPartitions``,
    deals the rows out anew. That can help when a few large row groups hold the
    whole log and many cores are free to parse it; a large log needs neither.
    """
    partitions = partitions or int(spark.conf.get(LOG_PARTITIONS, "0"))
    log = read_table(spark, folder, MESSAGE_TABLE, MESSAGE_LOG_SCHEMA)
    return log.repartition(partitions) if partitions else log


def stream_message_log(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed log as a file stream; every file present is read from the start.

    New files that land in the table's location are picked up by later
    micro-batches. ``max_files_per_trigger`` bounds the size of one batch.
    """
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, MESSAGE_TABLE))


def stream_message_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder that message files land in, as a file stream."""
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str = config.DEFAULT_BOOTSTRAP_SERVERS,
    topic: str = config.DEFAULT_TOPIC,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic from its earliest offset, renamed to the log's columns.

    Lost offsets do not fail the stream. Needs the Kafka connector on the
    class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "key",
        "value",
        F.col("timestamp").alias("broker_time"),
    )
