"""The stream jobs. Each takes a streaming DataFrame with the message-log columns
(``msg_offset, msg_partition, key, value, broker_time``), starts one query with
its own checkpoint folder and returns the :class:`StreamingQuery`.

A restart on the same checkpoint resumes after the last committed batch.
With ``available_now`` a job drains the input present at start and stops;
otherwise it runs batch after batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..operators.alerts import EPISODE_GAP_SECONDS, episode_measures, raise_alerts
from ..operators.contacts import contacts, first_observations, lost_contacts
from ..operators.emergencies import emergency_sightings, emergency_table
from ..operators.fleets import fleet_summary
from ..operators.flights import ground_changes
from ..operators.landings import LANDING_SECONDS, landings_after
from ..operators.parsing import identified_states, parse_messages, parsed_columns, quarantined_messages, summarizable_states
from ..operators.positions import flatten_latest, newest_state, position_candidates, position_history, position_log
from ..operators.traffic import country_summary, enrich_summary, summary_partials
from ..schemas import ALERT_LANDING_SCHEMA, POSITION_HISTORY_SCHEMA, with_field
from ..sources.results import read_result_table
from .days import event_day, newest_days, on_days
from .sinks import aggregate_and_write, print_sample, require_own_output, with_trigger, write_batch_partition, write_version


def start_console_job(
    messages: DataFrame, output: str, checkpoint: str, available_now: bool = False, num_rows: int = 20
) -> StreamingQuery:
    """Parse the log, keep identified states and print a sample of each batch, as a parsing check.

    The states of each batch are written under its batch id, and the sample is
    read from there, so what is printed is what was kept.
    """
    require_own_output(messages.sparkSession, output, checkpoint)
    states = parsed_columns(identified_states(parse_messages(messages)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        print_sample(write_batch_partition(batch, output, batch_id), batch_id, num_rows)

    writer = states.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def start_alerts_job(messages: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append low-altitude and high-speed alerts to a Parquet folder of their own.

    The rules share one read of each batch.
    """
    alerts = raise_alerts(parse_messages(messages))
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return with_trigger(writer, available_now).start()


def start_position_log_job(
    messages: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append every identified observation with a time and a position; appended rows are never rewritten."""
    positions = position_log(parse_messages(messages))
    writer = (
        positions.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return with_trigger(writer, available_now).start()


def summarize_batch(batch: DataFrame) -> DataFrame:
    """The country summary of one micro-batch alone."""
    return country_summary(summarizable_states(parse_messages(batch)))


def start_country_summary_job(
    messages: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Write each micro-batch's own per-minute, per-country summary under its batch id.

    A group that spans batches gets one row per batch, with counts that add
    up to the count over the whole input. Empty batches write nothing; a
    retried batch replaces its earlier attempt.
    """
    require_own_output(messages.sparkSession, output, checkpoint)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        aggregate_and_write(summarize_batch, output)
    )
    return with_trigger(writer, available_now).start()


def start_summary_partials_job(
    messages: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Write each micro-batch's per-minute, per-country sums and counts under its batch id.

    Unlike the per-batch means of the summary job, these rows merge exactly
    across batches, so hourly and daily rollups read this small table instead
    of the log. Empty batches write nothing; a retried batch replaces its
    earlier attempt.
    """
    require_own_output(messages.sparkSession, output, checkpoint)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        aggregate_and_write(lambda batch: summary_partials(summarizable_states(parse_messages(batch))), output)
    )
    return with_trigger(writer, available_now).start()


def start_enriched_summary_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    load_dimension: Callable[[], DataFrame],
    available_now: bool = False,
) -> StreamingQuery:
    """As the country summary job, with region and continent.

    ``load_dimension`` is called for every micro-batch, so edits to the
    dimension apply without a restart.
    """

    def transform(batch: DataFrame) -> DataFrame:
        return enrich_summary(summarize_batch(batch), load_dimension())

    require_own_output(messages.sparkSession, output, checkpoint)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        aggregate_and_write(transform, output)
    )
    return with_trigger(writer, available_now).start()


def start_fleet_summary_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    load_registry: Callable[[], DataFrame],
    available_now: bool = False,
) -> StreamingQuery:
    """Write each micro-batch's traffic by operator and aircraft type; the registry is read anew for each."""

    def transform(batch: DataFrame) -> DataFrame:
        return fleet_summary(summarizable_states(parse_messages(batch)), load_registry())

    require_own_output(messages.sparkSession, output, checkpoint)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        aggregate_and_write(transform, output)
    )
    return with_trigger(writer, available_now).start()


def start_watermarked_summary_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """A stateful summary: one final row per minute and country, after the watermark passes.

    Windows stay open in the state store across batches until the watermark
    (the newest event time minus ``delay``) passes their end; observations
    older than the watermark are dropped. Rows are appended to a Parquet
    folder of their own.
    """
    observations = summarizable_states(parse_messages(messages)).withWatermark("api_event_time", delay)
    writer = (
        country_summary(observations)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return with_trigger(writer, available_now).start()


def start_alert_episodes_job(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each alert episode once no alert can extend it any more.

    An episode is an event-time session window per aircraft and rule: alerts
    at most ``gap_seconds`` apart share one (Spark merges sessions whose
    windows touch). Open sessions live in the state store across batches; a
    session is written when the watermark (newest alert time minus ``delay``)
    passes its last alert plus the gap. Alerts behind the watermark are
    dropped, as is any alert without an aircraft or event time.
    """
    alerts = (
        raise_alerts(parse_messages(messages))
        .where(F.col("icao24").isNotNull() & F.col("api_event_time").isNotNull())
        .withWatermark("api_event_time", delay)
    )
    episodes = alerts.groupBy(
        "icao24", "alert_type", F.session_window("api_event_time", f"{int(gap_seconds)} seconds").alias("session")
    ).agg(*episode_measures())
    writer = (
        episodes.select(
            "icao24",
            "alert_type",
            F.col("session.start").alias("episode_start"),
            "episode_end",
            "alerts",
            "peak_velocity_mps",
            "lowest_baro_altitude_m",
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return with_trigger(writer, available_now).start()


def start_latest_state_job(
    messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a table with each aircraft's newest positioned observation.

    The newest candidate per address is a streaming aggregation whose state
    holds one row per aircraft, so a late message never replaces a newer
    row. After each batch the full table is written as a new ``version=N``
    (a retry rewrites the same version); readers take the newest version.
    """
    require_own_output(messages.sparkSession, table_path, checkpoint)
    newest = (
        position_candidates(parse_messages(messages, carry=("msg_offset",)))
        .groupBy("icao24")
        .agg(newest_state().alias("newest"))
    )
    writer = (
        newest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_version(flatten_latest(batch), table_path, batch_id))
    )
    return with_trigger(writer, available_now).start()


def start_position_history_job(
    messages: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a history of all positions by event date, in which no retried copy counts.

    Each batch adds files to the dates of its own rows and touches no others. A
    copy of a message of an earlier batch is found by its digest among the rows
    of the same dates.
    """
    spark = messages.sparkSession
    require_own_output(spark, table_path, checkpoint)
    schema = with_field(POSITION_HISTORY_SCHEMA, "digest", T.BinaryType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = position_history(batch).persist()
        try:
            dates = [row.event_date for row in new.select("event_date").distinct().collect()]
            if not dates:
                return
            held = read_result_table(spark, table_path, schema, partitions=("batch_id",)).where(
                F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id)
            )
            added = new.join(held.select("digest"), "digest", "left_anti").select(*schema.fieldNames())
            write_batch_partition(added.hint("rebalance", "event_date"), table_path, batch_id, divided_by=("event_date",))
        finally:
            new.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def start_emergency_codes_job(
    messages: DataFrame, table_path: str, sightings_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a table of aircraft that transmit an emergency code, brought up to date with every batch.

    The sightings of each batch are kept under its batch id, and the table is
    made from all of them as a new ``version=N``. So neither late messages nor
    the cut into batches change it. Emergencies are rare, which keeps both small.
    """
    spark = messages.sparkSession
    require_own_output(spark, table_path, checkpoint)
    require_own_output(spark, sightings_path, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sightings = write_batch_partition(
            emergency_sightings(parse_messages(batch, carry=("msg_offset",))), sightings_path, batch_id
        )
        write_version(emergency_table(read_result_table(spark, sightings_path, sightings.schema)), table_path, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def start_lost_contact_job(
    messages: DataFrame, table_path: str, store_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a table of airborne aircraft that fell silent, brought up to date with every batch.

    The instants of all aircraft and the contacts made of them are stored by day at
    ``store_path``. A batch redoes the contacts of its own days only, so a late
    message ends, splits or removes the silence it falls into, and neither late
    messages nor the cut into batches change the table. Contacts are few for each
    aircraft and day; the table is made from all of them as a new ``version=N``.
    """
    spark = messages.sparkSession
    require_own_output(spark, table_path, checkpoint)
    require_own_output(spark, store_path, checkpoint)
    instants_path, contacts_path = f"{store_path}/instants", f"{store_path}/contacts"
    values = ("on_ground", "callsign", "latitude", "longitude", "baro_altitude")

    def handle(batch: DataFrame, batch_id: int) -> None:
        observations = parse_messages(batch, carry=("msg_offset",)).where("icao24 != '' and api_event_time is not null")
        instants = first_observations(observations, values).withColumn("day", event_day("api_event_time"))
        new = write_batch_partition(instants, instants_path, batch_id, divided_by=("day",))
        days = {row.day for row in new.select("day").distinct().collect()}
        if not days:
            return
        held = on_days(read_result_table(spark, instants_path, instants.schema), days)
        whole = first_observations(held, values).withColumn("day", event_day("api_event_time"))
        found = contacts(whole)
        write_batch_partition(found, contacts_path, batch_id, divided_by=("day",))
        stored = newest_days(read_result_table(spark, contacts_path, found.schema, partitions=("batch_id",)))
        write_version(lost_contacts(stored), table_path, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def start_alert_landing_job(
    messages: DataFrame, table_path: str, store_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a table of all alerts, each with the landing that follows it within half an hour.

    Alerts and ground statuses are stored by day at ``store_path``. A batch redoes
    the days whose alerts it may concern, so an alert's row is completed when its
    landing arrives in a later batch. The table is read with ``newest_days``.
    """
    spark = messages.sparkSession
    require_own_output(spark, table_path, checkpoint)
    require_own_output(spark, store_path, checkpoint)
    alerts_path, ground_path = f"{store_path}/alerts", f"{store_path}/ground"
    columns = ("msg_offset", "alert_type", "icao24", "callsign", "origin_country", "api_event_time")
    values = ("on_ground", "callsign", "origin_country", "latitude", "longitude")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch, carry=("msg_offset",)).persist()
        try:
            raised = raise_alerts(parsed, carry=("msg_offset",)).select(*columns, event_day("api_event_time").alias("day"))
            alerts = write_batch_partition(raised, alerts_path, batch_id, divided_by=("day",))
            status = parsed.where("icao24 != '' and api_event_time is not null and on_ground is not null")
            status = first_observations(status, values).withColumn("day", event_day("api_event_time"))
            ground = write_batch_partition(status, ground_path, batch_id, divided_by=("day",))
        finally:
            parsed.unpersist()
        earlier = event_day(F.col("api_event_time") - F.make_interval(secs=F.lit(LANDING_SECONDS)))
        touched = alerts.select("day").union(ground.select("day")).union(ground.select(earlier))
        days = {row.day for row in touched.distinct().collect()}
        held = on_days(read_result_table(spark, alerts_path, raised.schema), days)
        with_next = days | {day + 1 for day in days if day is not None}
        changes = ground_changes(on_days(read_result_table(spark, ground_path, status.schema), with_next))
        completed = landings_after(held, changes.where("movement = 'LANDING'"))
        write_batch_partition(completed, table_path, batch_id, divided_by=("day",))

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def read_alert_landings(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that the alert and landing job keeps at ``table_path``."""
    table = read_result_table(spark, table_path, ALERT_LANDING_SCHEMA, partitions=("day", "batch_id"))
    return newest_days(table).drop("day", "batch_id")


def start_quarantine_job(
    messages: DataFrame, quarantine_path: str, accepted_path: str, checkpoint: str, available_now: bool = False, num_rows: int = 20
) -> StreamingQuery:
    """Set aside messages the jobs would drop, with the reason; write the others and print a sample of them.

    Both tables hold the rows of each batch under its batch id.
    """
    require_own_output(messages.sparkSession, quarantine_path, checkpoint)
    require_own_output(messages.sparkSession, accepted_path, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(quarantined_messages(batch), quarantine_path, batch_id)
        accepted = parsed_columns(identified_states(parse_messages(batch)))
        print_sample(write_batch_partition(accepted, accepted_path, batch_id), batch_id, num_rows)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to drain its input; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
