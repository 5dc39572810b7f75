"""Producer-side plans: snapshots to messages, sample archives, and archive replay.

Published messages go to a landed topic: a Parquet folder with the
message-log columns ``key`` and ``value`` (plus where each record came from),
which :func:`skytrace.sources.stream_message_folder` reads as a stream. With
the Kafka connector, :func:`publish_to_kafka` sends the same rows to a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions import epoch_to_instant, parse_record
from ..operators.archives import scan_archive
from ..operators.conflicts import conflict_forecast as forecast_conflicts
from ..operators.history import complete_history
from ..operators.parsing import is_airborne
from ..operators.separation import nearest_aircraft as nearest
from ..operators.snapshots import (
    cap_snapshot as cap,
    encode_messages,
    explode_snapshot as explode,
    normalize_states as normalize,
    restamp_states,
    snapshot_counts as counts,
)
from ..operators.traffic import country_summary
from ..schemas import RECORD_COLUMNS, RECORD_SCHEMA
from ..sources.archives import read_archive_lines
from ..sources.poll_archive import read_archived_records, write_poll_archive
from ..sources.dimension import read_country_dimension
from ..sources.exports import read_newest_export, write_export
from ..sources.snapshots import read_poll_snapshots
from .common import RunFolders, parsed_log


def publish_messages(messages: DataFrame, path: str, order: tuple[str, ...]) -> None:
    """Write keyed messages to a new landed topic folder, as a message log in the order of the ``order`` columns.

    Offsets are unique and rise in that order, with gaps. All messages get
    partition 0 and the time of the run as their broker time.
    """
    (
        messages.orderBy(*order)
        .withColumns(
            {
                "msg_offset": F.monotonically_increasing_id(),
                "msg_partition": F.lit(0),
                "broker_time": F.current_timestamp(),
            }
        )
        .write.parquet(path)
    )


def publish_to_kafka(
    messages: DataFrame,
    bootstrap_servers: str = config.DEFAULT_BOOTSTRAP_SERVERS,
    topic: str = config.DEFAULT_TOPIC,
) -> None:
    """Send ``key`` and ``value`` to a topic; needs the Kafka connector on the class path."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.linger.ms", "100")
        .option("kafka.retries", "5")
        .save()
    )


def read_published(spark: SparkSession, path: str, carry: tuple[str, ...]) -> DataFrame:
    """Published messages decoded back into ``carry`` columns, the key and the record."""
    return spark.read.parquet(path).select(
        *carry,
        F.col("key").cast("string").alias("msg_key"),
        parse_record(F.col("value").cast("string")).alias("record"),
    ).select(*carry, "msg_key", *[F.col("record")[c].alias(c) for c in RECORD_COLUMNS])


def explode_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return explode(read_poll_snapshots(spark, folder))


def cap_snapshot(spark: SparkSession, folder: str, n: int = config.PUBLISH_CAP) -> DataFrame:
    return cap(read_poll_snapshots(spark, folder), n)


def snapshot_counts(spark: SparkSession, folder: str, n: int = config.PUBLISH_CAP) -> DataFrame:
    return counts(read_poll_snapshots(spark, folder), n)


def normalize_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every poll, named, typed and stamped; no cap."""
    return normalize(explode(read_poll_snapshots(spark, folder)))


def poll_publish_job(spark: SparkSession, folder: str, n: int = config.PUBLISH_CAP) -> DataFrame:
    """Cap each poll, normalise its states and publish them as keyed JSON messages.

    Returns the published messages, decoded from the landed topic.
    """
    run = RunFolders(spark, "publish")
    records = normalize(cap(read_poll_snapshots(spark, folder), n))
    publish_messages(encode_messages(records, carry=("poll_id", "state_index")), run.output, ("poll_id", "state_index"))
    return read_published(spark, run.output, ("poll_id", "state_index"))


def sample_export_job(spark: SparkSession, folder: str, n: int = config.SAMPLE_CAP, place: str | None = None) -> DataFrame:
    """Export the first ``n`` normalised states of each poll at ``place`` as JSON lines, nulls written out.

    Returns what readers of ``place`` see: this export alone, however many came
    before. Without a place, the export lies in the folder of this run.
    """
    place = place or RunFolders(spark, "export").output
    write_export(normalize(cap(read_poll_snapshots(spark, folder), n)).select(*RECORD_COLUMNS), place)
    return read_newest_export(spark, place, RECORD_SCHEMA)


def poll_archive_job(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Archive every poll at ``place``, raw and as normalised records; return the records read back from there.

    Without a place, the archive lies in the folder of this run. Archiving polls
    again adds files; the readers of the archive see one copy of each poll.
    """
    place = place or RunFolders(spark, "poll-archive").output
    polls = read_poll_snapshots(spark, folder)
    records = normalize(explode(polls)).withColumn("line_no", F.col("state_index") + 1)
    write_poll_archive(polls, records, place)
    return read_archived_records(spark, place)


def nearest_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """For every airborne aircraft of every poll, the nearest other one."""
    return nearest(normalize_states(spark, folder))


def conflict_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of airborne aircraft of each poll that will come too close within 20 minutes."""
    return forecast_conflicts(normalize_states(spark, folder))


def complete_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one observation history of the message log, the polls and the archives, and return it.

    Archive files that are rejected whole are listed, with their reasons, next to the table.
    """
    run = RunFolders(spark, "complete-history")
    archives = scan_archive(read_archive_lines(spark, folder))
    archives.rejected.write.parquet(run.sub("rejected"))
    log = parsed_log(spark, folder, carry=("msg_offset",))
    history = complete_history(log, normalize_states(spark, folder), archives.records)
    history.write.parquet(run.output)
    return spark.read.schema(history.schema).parquet(run.output)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archive files whose every line parses and that hold a record."""
    return scan_archive(read_archive_lines(spark, folder)).records


def archive_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files rejected whole, each with its reason."""
    return scan_archive(read_archive_lines(spark, folder)).rejected


def publish_archives(lines: DataFrame, topic: str, rejected: str, at: Column | None = None) -> None:
    """Publish the records of all accepted archive files in file and line order; list the other files in ``rejected``.

    With ``at`` every time of every record is set to that instant; else the records keep theirs.
    """
    scan = scan_archive(lines)
    scan.rejected.write.parquet(rejected)
    records = scan.records if at is None else restamp_states(scan.records, at)
    publish_messages(encode_messages(records, carry=("file_name", "line_no")), topic, ("file_name", "line_no"))


def archive_replay_job(
    spark: SparkSession, folder: str, at: Column | None = None, original_times: bool = False
) -> DataFrame:
    """Replay accepted archive records as messages, in file and line order, with every time set to ``at``.

    ``at`` defaults to the run's current time; with ``original_times`` the
    records keep the times that they have. Rejected files publish
    nothing; they are written, with their reasons, next to the messages.
    """
    run = RunFolders(spark, "replay")
    if not original_times and at is None:
        at = F.current_timestamp()
    publish_archives(read_archive_lines(spark, folder), run.output, run.sub("rejected"), None if original_times else at)
    return read_published(spark, run.output, ("file_name", "line_no"))


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return read_country_dimension(spark, folder)


def snapshot_country_summary(spark: SparkSession, folder: str, n: int = config.PUBLISH_CAP) -> DataFrame:
    """Per-minute, per-country airborne summary straight from the snapshots.

    The same records the producer publishes (capped, normalised), summarised
    without going through messages; every state of a poll falls in the
    poll's minute.
    """
    records = normalize(cap(read_poll_snapshots(spark, folder), n))
    observations = records.where(
        F.col("icao24").isNotNull()
        & is_airborne()
        & F.col("origin_country").isNotNull()
    ).withColumn("api_event_time", epoch_to_instant("api_time"))
    observations = observations.where(F.col("api_event_time").isNotNull())
    return country_summary(observations)
