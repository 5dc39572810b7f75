"""The stream jobs run over a table folder's message log until it is drained.

Each function starts the job with ``availableNow`` on a new checkpoint and
output folder under the shared checkpoint folder, waits for it, and returns
the rows the job committed, read back from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.snapshots import encode_messages
from ..operators.traffic import hourly_and_daily_from_partials
from ..schemas import (
    ALERT_EPISODE_SCHEMA,
    ALERT_SCHEMA,
    EMERGENCY_SCHEMA,
    ENRICHED_SUMMARY_SCHEMA,
    FLEET_SUMMARY_SCHEMA,
    LATEST_STATE_SCHEMA,
    LOST_CONTACT_SCHEMA,
    PARSED_SCHEMA,
    POSITION_HISTORY_SCHEMA,
    POSITION_SCHEMA,
    QUARANTINE_SCHEMA,
    SUMMARY_PARTIALS_SCHEMA,
    SUMMARY_SCHEMA,
)
from ..sources.archives import read_archive_lines
from ..sources.dimension import read_country_dimension
from ..sources.messages import stream_message_folder, stream_message_log
from ..sources.registry import read_registry
from ..sources.results import read_result_table
from ..streaming import jobs
from ..streaming.compaction import compact, compacted_dates, read_compacted
from ..streaming.sinks import latest_version
from ..streaming.modes import start_mode
from . import dashboard
from .catalog import register_tables
from .common import RunFolders
from .ingest import normalize_states, publish_archives, publish_messages


def console_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the console check over the log; return the identified states that it wrote and printed from."""
    run = RunFolders(spark, "console")
    jobs.run_to_end(
        jobs.start_console_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, PARSED_SCHEMA)


def alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "alerts")
    jobs.run_to_end(
        jobs.start_alerts_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, ALERT_SCHEMA)


def alert_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert-episode stream over the log; return the episodes the watermark closed."""
    run = RunFolders(spark, "episodes")
    jobs.run_to_end(
        jobs.start_alert_episodes_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, ALERT_EPISODE_SCHEMA)


def position_log_job(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "positions")
    jobs.run_to_end(
        jobs.start_position_log_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, POSITION_SCHEMA)


def result_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The position log job's committed rows, read back from its folder."""
    return position_log_job(spark, folder)


def country_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "summary")
    jobs.run_to_end(
        jobs.start_country_summary_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, SUMMARY_SCHEMA)


def country_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the summary-partials stream over the log; roll its written rows up to hours and days."""
    run = RunFolders(spark, "partials")
    jobs.run_to_end(
        jobs.start_summary_partials_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return hourly_and_daily_from_partials(read_result_table(spark, run.output, SUMMARY_PARTIALS_SCHEMA))


def enriched_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "enriched")
    jobs.run_to_end(
        jobs.start_enriched_summary_job(
            stream_message_log(spark, folder),
            run.output,
            run.checkpoint,
            lambda: read_country_dimension(spark, folder),
            available_now=True,
        )
    )
    return read_result_table(spark, run.output, ENRICHED_SUMMARY_SCHEMA)


def fleet_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fleet summary over the log; return the rows it wrote."""
    run = RunFolders(spark, "fleets")
    jobs.run_to_end(
        jobs.start_fleet_summary_job(
            stream_message_log(spark, folder), run.output, run.checkpoint, lambda: read_registry(spark, folder), available_now=True
        )
    )
    return read_result_table(spark, run.output, FLEET_SUMMARY_SCHEMA)


def archive_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild traffic history: publish archived records with their own times and summarise them with the stream job.

    Rejected files are written, with their reasons, next to the messages.
    """
    run = RunFolders(spark, "backfill")
    publish_archives(read_archive_lines(spark, folder), run.sub("topic"), run.sub("rejected"))
    jobs.run_to_end(
        jobs.start_enriched_summary_job(
            stream_message_folder(spark, run.sub("topic")),
            run.output,
            run.checkpoint,
            lambda: read_country_dimension(spark, folder),
            available_now=True,
        )
    )
    return read_result_table(spark, run.output, ENRICHED_SUMMARY_SCHEMA)


def live_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every polled state as a message log and keep each aircraft's current state from it."""
    run = RunFolders(spark, "live")
    order = ("poll_id", "state_index")
    publish_messages(encode_messages(normalize_states(spark, folder), carry=order), run.sub("topic"), order)
    jobs.run_to_end(
        jobs.start_latest_state_job(
            stream_message_folder(spark, run.sub("topic")), run.output, run.checkpoint, available_now=True
        )
    )
    table = read_result_table(spark, run.output, LATEST_STATE_SCHEMA, partitions=("version",))
    return latest_version(table).drop("msg_offset")


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the summary, position and alert jobs, register their tables, and return all headline figures in one row.

    The figures are computed from the written tables alone, so the log is parsed
    once for each job however many figures there are.
    """
    run = RunFolders(spark, "dashboard")
    outputs = {
        "enriched-summary": config.ENRICHED_SUMMARY_DIR,
        "latest-positions": config.POSITION_LOG_DIR,
        "alerts": config.ALERTS_DIR,
    }
    for mode, table in outputs.items():
        jobs.run_to_end(
            start_mode(
                mode,
                stream_message_log(spark, folder),
                f"{run.output}/{table}",
                f"{run.checkpoint}/{table}",
                lambda: read_country_dimension(spark, folder),
                available_now=True,
            )
        )
    database = "dashboard_" + run.root.rpartition("-")[2]
    register_tables(spark, run.output, database)
    summary, positions, alerts = (
        spark.table(f"{database}.{t}") for t in ("aircraft_country_summary_enriched", "latest_aircraft_states", "aircraft_alerts")
    )
    current = dashboard.current_window(summary)
    figures = [
        dashboard.kpi_active_aircraft(current),
        dashboard.kpi_country_count(current),
        dashboard.kpi_avg_speed(current),
        dashboard.kpi_alert_count(alerts),
        dashboard.kpi_position_count(positions),
        dashboard.kpi_fastest_speed(positions),
        dashboard.kpi_airborne_count(positions),
    ]
    return spark.range(1).select(*[figure.scalar().alias(figure.columns[0]) for figure in figures])


def watermarked_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "watermarked")
    jobs.run_to_end(
        jobs.start_watermarked_summary_job(
            stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True
        )
    )
    return read_result_table(spark, run.output, SUMMARY_SCHEMA)


def latest_state_per_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    run = RunFolders(spark, "latest")
    jobs.run_to_end(
        jobs.start_latest_state_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return latest_version(read_result_table(spark, run.output, LATEST_STATE_SCHEMA, partitions=("version",)))


def position_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take the whole log into a history table by event date; return the table."""
    run = RunFolders(spark, "history")
    jobs.run_to_end(
        jobs.start_position_history_job(stream_message_log(spark, folder), run.output, run.checkpoint, available_now=True)
    )
    return read_result_table(spark, run.output, POSITION_HISTORY_SCHEMA)


def emergency_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the emergency stream over the log; return its table of aircraft and codes."""
    run = RunFolders(spark, "emergencies")
    jobs.run_to_end(
        jobs.start_emergency_codes_job(
            stream_message_log(spark, folder), run.output, run.sub("sightings"), run.checkpoint, available_now=True
        )
    )
    return latest_version(read_result_table(spark, run.output, EMERGENCY_SCHEMA, partitions=("version",)))


def lost_contact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the contact stream over the log; return its table of airborne aircraft that fell silent."""
    run = RunFolders(spark, "contacts")
    jobs.run_to_end(
        jobs.start_lost_contact_job(
            stream_message_log(spark, folder), run.output, run.sub("store"), run.checkpoint, available_now=True
        )
    )
    return latest_version(read_result_table(spark, run.output, LOST_CONTACT_SCHEMA, partitions=("version",)))


def alert_to_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert and landing stream over the log; return every alert with the landing that follows."""
    run = RunFolders(spark, "landings")
    jobs.run_to_end(
        jobs.start_alert_landing_job(
            stream_message_log(spark, folder), run.output, run.sub("store"), run.checkpoint, available_now=True
        )
    )
    return jobs.read_alert_landings(spark, run.output)


def compacted_results(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert and position jobs over the message files in ``topic`` and compact their tables.

    Returns what each date of the compacted tables holds.
    """
    run = RunFolders(spark, "compaction")
    tables = {
        "alerts": (jobs.start_alerts_job, ALERT_SCHEMA),
        "latest_aircraft": (jobs.start_position_log_job, POSITION_SCHEMA),
    }
    found = []
    for name, (start, schema) in tables.items():
        output, place = f"{run.output}/{name}", run.sub(f"compacted/{name}")
        messages = stream_message_folder(spark, topic, max_files_per_trigger)
        jobs.run_to_end(start(messages, output, f"{run.checkpoint}/{name}", available_now=True))
        compact(spark, output, place, schema)
        dates = compacted_dates(read_compacted(spark, place, schema))
        found.append(dates.select(F.lit(name).alias("table_name"), *dates.columns))
    return found[0].unionByName(found[1])


def quarantined_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validating console job; return the side table of quarantined messages."""
    run = RunFolders(spark, "quarantine")
    jobs.run_to_end(
        jobs.start_quarantine_job(
            stream_message_log(spark, folder), run.output, run.sub("accepted"), run.checkpoint, available_now=True
        )
    )
    return read_result_table(spark, run.output, QUARANTINE_SCHEMA)
