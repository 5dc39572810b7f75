"""SQL access to the output tables: table registration and the SQL reports.

The four output folders are registered as Parquet tables, so any Spark SQL
client can query them. The reports are plain SQL over those table names;
:func:`run_report` also runs them over DataFrames, bound to the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import config
from ..schemas import ALERT_SCHEMA, ENRICHED_SUMMARY_SCHEMA, POSITION_SCHEMA, SUMMARY_SCHEMA

# Default database the output tables are registered in; every function takes another by argument.
DATABASE = "aircraft_telemetry"

# Table name -> (schema, output subfolder, partitioned by batch id).
OUTPUT_TABLES: dict[str, tuple[T.StructType, str, bool]] = {
    "aircraft_country_summary": (SUMMARY_SCHEMA, config.SUMMARY_DIR, True),
    "aircraft_alerts": (ALERT_SCHEMA, config.ALERTS_DIR, False),
    "aircraft_country_summary_enriched": (ENRICHED_SUMMARY_SCHEMA, config.ENRICHED_SUMMARY_DIR, True),
    "latest_aircraft_states": (POSITION_SCHEMA, config.POSITION_LOG_DIR, False),
}


def table_ddl(name: str, location: str, database: str = DATABASE) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for one output table, generated from its schema."""
    schema, _, partitioned = OUTPUT_TABLES[name]
    columns = [f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields]
    if partitioned:
        columns.append("`batch_id` BIGINT")
    partition = "PARTITIONED BY (batch_id)\n" if partitioned else ""
    return (
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` (\n  "
        + ",\n  ".join(columns)
        + f"\n)\nUSING parquet\n{partition}LOCATION '{location}'"
    )


def _folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def register_tables(spark: SparkSession, output_root: str, database: str = DATABASE) -> list[str]:
    """Create the database and the four tables over ``output_root``'s subfolders.

    Tables that exist are left as they are; partitions written since are
    recovered. A folder no job has written yet gives an empty table, which a
    later registration fills. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, (_, subdir, partitioned) in OUTPUT_TABLES.items():
        location = f"{output_root.rstrip('/')}/{subdir}"
        spark.sql(table_ddl(name, location, database))
        if partitioned and _folder_exists(spark, location):
            spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
        names.append(f"{database}.{name}")
    return names


# The SQL reports. Each ranks on its key, then breaks ties by every output
# column ascending with nulls last; ROUND is half away from zero.

TOP_COUNTRIES_SQL = """
SELECT origin_country, aircraft_count, ROUND(avg_velocity_mps, 2) AS avg_speed
FROM {aircraft_country_summary}
ORDER BY aircraft_count DESC NULLS LAST,
         origin_country ASC NULLS LAST, aircraft_count ASC NULLS LAST, avg_speed ASC NULLS LAST
LIMIT 10
"""

TOP_ENRICHED_SQL = """
SELECT origin_country, region, continent, aircraft_count
FROM {aircraft_country_summary_enriched}
ORDER BY aircraft_count DESC NULLS LAST,
         origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST,
         aircraft_count ASC NULLS LAST
LIMIT 10
"""

FASTEST_POSITIONS_SQL = """
SELECT callsign, origin_country, latitude, longitude, ROUND(velocity, 2) AS speed
FROM {latest_aircraft_states}
ORDER BY velocity DESC NULLS LAST,
         callsign ASC NULLS LAST, origin_country ASC NULLS LAST, latitude ASC NULLS LAST,
         longitude ASC NULLS LAST, speed ASC NULLS LAST
LIMIT 10
"""

RECENT_COUNTRIES_SQL = """
SELECT origin_country, region, continent, aircraft_count, ROUND(avg_velocity_mps, 2) AS avg_speed
FROM {aircraft_country_summary_enriched}
ORDER BY window_start DESC NULLS LAST, aircraft_count DESC NULLS LAST,
         origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST,
         aircraft_count ASC NULLS LAST, avg_speed ASC NULLS LAST
LIMIT 10
"""

RECENT_POSITIONS_SQL = """
SELECT callsign, origin_country, ROUND(latitude, 4) AS lat, ROUND(longitude, 4) AS lon,
       ROUND(velocity, 2) AS speed
FROM {latest_aircraft_states}
ORDER BY api_event_time DESC NULLS LAST,
         callsign ASC NULLS LAST, origin_country ASC NULLS LAST, lat ASC NULLS LAST,
         lon ASC NULLS LAST, speed ASC NULLS LAST
LIMIT 10
"""

RECENT_ALERTS_SQL = """
SELECT alert_type, callsign, origin_country, ROUND(baro_altitude, 2) AS altitude_m,
       ROUND(velocity, 2) AS speed
FROM {aircraft_alerts}
ORDER BY api_event_time DESC NULLS LAST,
         alert_type ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST,
         altitude_m ASC NULLS LAST, speed ASC NULLS LAST
LIMIT 10
"""


def run_report(spark: SparkSession, sql_text: str, **tables: DataFrame) -> DataFrame:
    """Run a report over DataFrames bound to the table names it uses."""
    return spark.sql(sql_text, **tables)


def run_report_on_catalog(spark: SparkSession, sql_text: str, database: str = DATABASE) -> DataFrame:
    """Run a report over the registered tables of ``database``."""
    names = {name: f"`{database}`.`{name}`" for name in OUTPUT_TABLES}
    return spark.sql(sql_text.format(**names))
