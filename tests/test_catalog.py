"""Registered output tables answer the SQL reports as the reports over DataFrames do."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F
from reference import _norm

from skytrace.plans import catalog
from skytrace.plans.common import log_alerts, log_enriched_summary, log_positions, log_summary
from skytrace.streaming.sinks import write_batch_partition

REPORTS = {
    catalog.TOP_COUNTRIES_SQL: "aircraft_country_summary",
    catalog.TOP_ENRICHED_SQL: "aircraft_country_summary_enriched",
    catalog.FASTEST_POSITIONS_SQL: "latest_aircraft_states",
    catalog.RECENT_COUNTRIES_SQL: "aircraft_country_summary_enriched",
    catalog.RECENT_POSITIONS_SQL: "latest_aircraft_states",
    catalog.RECENT_ALERTS_SQL: "aircraft_alerts",
}


def _write_outputs(spark, folder, root, batches):
    """Write the job outputs as the stream jobs lay them out, summaries split into batches."""
    summary = log_summary(spark, folder).withColumn("part", F.hour("window_start") % batches)
    enriched = log_enriched_summary(spark, folder).withColumn("part", F.hour("window_start") % batches)
    for b in range(batches):
        write_batch_partition(summary.where(F.col("part") == b).drop("part"), f"{root}/country_summary", b)
        write_batch_partition(
            enriched.where(F.col("part") == b).drop("part"), f"{root}/country_summary_enriched", b
        )
    log_alerts(spark, folder).write.mode("overwrite").parquet(f"{root}/alerts")
    log_positions(spark, folder).write.mode("overwrite").parquet(f"{root}/latest_aircraft")


def test_registered_tables_answer_the_reports(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = f"{scratch_dir}/outputs"
    _write_outputs(spark, folder, root, batches=3)
    database = f"reports_{uuid.uuid4().hex[:8]}"
    names = catalog.register_tables(spark, root, database)
    assert sorted(names) == sorted(f"{database}.{t}" for t in catalog.OUTPUT_TABLES)

    frames = {
        "aircraft_country_summary": log_summary(spark, folder),
        "aircraft_country_summary_enriched": log_enriched_summary(spark, folder),
        "latest_aircraft_states": log_positions(spark, folder),
        "aircraft_alerts": log_alerts(spark, folder),
    }
    assert spark.table(f"{database}.aircraft_country_summary").count() == frames["aircraft_country_summary"].count()
    for sql_text, table in REPORTS.items():
        on_catalog = catalog.run_report_on_catalog(spark, sql_text, database).collect()
        on_frames = catalog.run_report(spark, sql_text, **{table: frames[table]}).collect()
        assert [_norm(tuple(r)) for r in on_catalog] == [_norm(tuple(r)) for r in on_frames]


def test_registering_again_picks_up_new_batches(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = f"{scratch_dir}/outputs"
    summary = log_summary(spark, folder)
    first = summary.where(F.hour("window_start") < 12)
    write_batch_partition(first, f"{root}/country_summary", 0)
    # Only the summary has been written; the other folders do not exist yet.
    database = f"reports_{uuid.uuid4().hex[:8]}"
    catalog.register_tables(spark, root, database)
    table = f"{database}.aircraft_country_summary"
    assert spark.table(table).count() == first.count()
    assert spark.table(f"{database}.aircraft_alerts").count() == 0
    assert spark.table(f"{database}.aircraft_country_summary_enriched").count() == 0

    write_batch_partition(summary.where(F.hour("window_start") >= 12), f"{root}/country_summary", 1)
    catalog.register_tables(spark, root, database)
    assert spark.table(table).count() == summary.count()
    assert sorted(r.batch_id for r in spark.table(table).select("batch_id").distinct().collect()) == [0, 1]
