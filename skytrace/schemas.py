"""Declared schemas of every input and output table.

Nothing in the library infers a schema: streams, JSON and CSV are always read
with one of these, so a malformed input produces nulls instead of a different
schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
BOOLEAN = T.BooleanType()
TIMESTAMP = T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 17 positional fields of one aircraft state in a snapshot, in array order.
STATE_POSITIONS: list[tuple[str, T.DataType]] = [
    ("icao24", STRING),
    ("callsign", STRING),
    ("origin_country", STRING),
    ("time_position", LONG),
    ("last_contact", LONG),
    ("longitude", DOUBLE),
    ("latitude", DOUBLE),
    ("baro_altitude", DOUBLE),
    ("on_ground", BOOLEAN),
    ("velocity", DOUBLE),
    ("true_track", DOUBLE),
    ("vertical_rate", DOUBLE),
    ("sensors", STRING),
    ("geo_altitude", DOUBLE),
    ("squawk", STRING),
    ("spi", BOOLEAN),
    ("position_source", INT),
]

# Fields added when a state is normalised: the poll time and four ISO-8601 texts.
STAMP_FIELDS: list[tuple[str, T.DataType]] = [
    ("api_time", LONG),
    ("api_time_utc", STRING),
    ("time_position_utc", STRING),
    ("last_contact_utc", STRING),
    ("ingested_at_utc", STRING),
]

# One normalised state record: the JSON object carried by every message.
RECORD_FIELDS = STATE_POSITIONS + STAMP_FIELDS
RECORD_SCHEMA = _struct(RECORD_FIELDS)
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# The message log: one row per message on the aircraft-state topic.
MESSAGE_LOG_SCHEMA = _struct(
    [
        ("msg_offset", LONG),
        ("msg_partition", INT),
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("broker_time", TIMESTAMP),
    ]
)

# Landed API responses, one row per poll.
POLL_SNAPSHOT_SCHEMA = _struct(
    [("poll_id", LONG), ("time", LONG), ("states", T.ArrayType(T.ArrayType(STRING)))]
)

# A saved API response document, as written by a poller.
SNAPSHOT_DOCUMENT_SCHEMA = _struct([("time", LONG), ("states", T.ArrayType(T.ArrayType(STRING)))])

# Lines of JSON-lines archive files.
ARCHIVE_LINE_SCHEMA = _struct([("file_name", STRING), ("line_no", INT), ("line", STRING)])

# Country dimension.
COUNTRY_SCHEMA = _struct([("country", STRING), ("region", STRING), ("continent", STRING)])

# A parsed message: broker envelope, the record, and three parsed instants.
PARSED_FIELDS: list[tuple[str, T.DataType]] = (
    [("kafka_key", STRING), ("kafka_timestamp", TIMESTAMP)]
    + RECORD_FIELDS
    + [("api_event_time", TIMESTAMP), ("last_contact_time", TIMESTAMP), ("ingested_at", TIMESTAMP)]
)
PARSED_SCHEMA = _struct(PARSED_FIELDS)
PARSED_COLUMNS = [name for name, _ in PARSED_FIELDS]

SUMMARY_MEASURES: list[tuple[str, T.DataType]] = [
    ("avg_baro_altitude_m", DOUBLE),
    ("avg_geo_altitude_m", DOUBLE),
    ("avg_velocity_mps", DOUBLE),
    ("max_velocity_mps", DOUBLE),
    ("min_baro_altitude_m", DOUBLE),
]

# Per-minute, per-country airborne traffic.
SUMMARY_SCHEMA = _struct(
    [("window_start", TIMESTAMP), ("window_end", TIMESTAMP), ("origin_country", STRING), ("aircraft_count", LONG)]
    + SUMMARY_MEASURES
    + [("processed_at", TIMESTAMP)]
)
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()

# Per-minute, per-country sums and counts behind the summary means; rows for one
# minute and country (from several micro-batches) merge exactly by adding them.
SUMMARY_PARTIALS_SCHEMA = _struct(
    [
        ("window_start", TIMESTAMP),
        ("window_end", TIMESTAMP),
        ("origin_country", STRING),
        ("observations", LONG),
        ("sum_baro_altitude", DOUBLE),
        ("sum_geo_altitude", DOUBLE),
        ("sum_velocity", DOUBLE),
        ("n_baro_altitude", LONG),
        ("n_geo_altitude", LONG),
        ("n_velocity", LONG),
        ("max_velocity_mps", DOUBLE),
        ("min_baro_altitude_m", DOUBLE),
    ]
)
SUMMARY_PARTIALS_COLUMNS = SUMMARY_PARTIALS_SCHEMA.fieldNames()

# Runs of one aircraft's alerts of one rule.
ALERT_EPISODE_SCHEMA = _struct(
    [
        ("icao24", STRING),
        ("alert_type", STRING),
        ("episode_start", TIMESTAMP),
        ("episode_end", TIMESTAMP),
        ("alerts", LONG),
        ("peak_velocity_mps", DOUBLE),
        ("lowest_baro_altitude_m", DOUBLE),
    ]
)

# The same with region and continent from the country dimension.
ENRICHED_SUMMARY_SCHEMA = _struct(
    [
        ("window_start", TIMESTAMP),
        ("window_end", TIMESTAMP),
        ("origin_country", STRING),
        ("region", STRING),
        ("continent", STRING),
        ("aircraft_count", LONG),
    ]
    + SUMMARY_MEASURES
    + [("processed_at", TIMESTAMP)]
)
ENRICHED_SUMMARY_COLUMNS = ENRICHED_SUMMARY_SCHEMA.fieldNames()

FLEET_SUMMARY_SCHEMA = _struct(
    [
        ("window_start", T.TimestampType()),
        ("window_end", T.TimestampType()),
        ("operator", T.StringType()),
        ("aircraft_type", T.StringType()),
        ("observations", T.LongType()),
        ("aircraft", T.LongType()),
        ("avg_baro_altitude_m", T.DoubleType()),
        ("avg_velocity_mps", T.DoubleType()),
        ("max_velocity_mps", T.DoubleType()),
        ("processed_at", T.TimestampType()),
    ]
)

# Low-altitude and high-speed alerts.
ALERT_SCHEMA = _struct(
    [
        ("alert_type", STRING),
        ("alert_message", STRING),
        ("icao24", STRING),
        ("callsign", STRING),
        ("origin_country", STRING),
        ("longitude", DOUBLE),
        ("latitude", DOUBLE),
        ("baro_altitude", DOUBLE),
        ("geo_altitude", DOUBLE),
        ("velocity", DOUBLE),
        ("vertical_rate", DOUBLE),
        ("api_event_time", TIMESTAMP),
        ("last_contact_time", TIMESTAMP),
        ("processed_at", TIMESTAMP),
    ]
)
ALERT_COLUMNS = ALERT_SCHEMA.fieldNames()

# The position log: every identified observation with a time and a position.
POSITION_SCHEMA = _struct(
    [
        ("icao24", STRING),
        ("callsign", STRING),
        ("origin_country", STRING),
        ("longitude", DOUBLE),
        ("latitude", DOUBLE),
        ("baro_altitude", DOUBLE),
        ("geo_altitude", DOUBLE),
        ("velocity", DOUBLE),
        ("true_track", DOUBLE),
        ("vertical_rate", DOUBLE),
        ("on_ground", BOOLEAN),
        ("api_event_time", TIMESTAMP),
        ("last_contact_time", TIMESTAMP),
        ("ingested_at", TIMESTAMP),
        ("processed_at", TIMESTAMP),
    ]
)
POSITION_COLUMNS = POSITION_SCHEMA.fieldNames()

# The position log by event date, without retried copies.
POSITION_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("msg_offset", LONG),
        *[f for f in POSITION_SCHEMA.fields if f.name != "processed_at"],
    ]
)
POSITION_HISTORY_COLUMNS = POSITION_HISTORY_SCHEMA.fieldNames()

# Aircraft that transmit an emergency code.
EMERGENCY_SCHEMA = _struct(
    [
        ("icao24", STRING),
        ("squawk", STRING),
        ("first_seen", TIMESTAMP),
        ("last_seen", TIMESTAMP),
        ("observations", LONG),
        ("callsign", STRING),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
        ("baro_altitude", DOUBLE),
    ]
)

# Airborne aircraft that fell silent.
LOST_CONTACT_SCHEMA = _struct(
    [
        ("icao24", STRING),
        ("last_seen", TIMESTAMP),
        ("seen_again", TIMESTAMP),
        ("callsign", STRING),
        ("position_time", TIMESTAMP),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
        ("baro_altitude", DOUBLE),
    ]
)

# Alerts with the landing that follows.
ALERT_LANDING_SCHEMA = _struct(
    [
        ("msg_offset", LONG),
        ("alert_type", STRING),
        ("icao24", STRING),
        ("callsign", STRING),
        ("origin_country", STRING),
        ("api_event_time", TIMESTAMP),
        ("landing_time", TIMESTAMP),
        ("seconds_to_landing", DOUBLE),
        ("landing_latitude", DOUBLE),
        ("landing_longitude", DOUBLE),
    ]
)

# The current-state table: newest positioned observation per aircraft.
LATEST_STATE_SCHEMA = _struct(
    [
        ("icao24", STRING),
        ("callsign", STRING),
        ("origin_country", STRING),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
        ("baro_altitude", DOUBLE),
        ("velocity", DOUBLE),
        ("on_ground", BOOLEAN),
        ("api_event_time", TIMESTAMP),
        ("last_contact_time", TIMESTAMP),
        ("msg_offset", LONG),
    ]
)
LATEST_STATE_COLUMNS = LATEST_STATE_SCHEMA.fieldNames()

# Messages the stream jobs would drop, with the reason.
QUARANTINE_SCHEMA = _struct(
    [("msg_offset", LONG), ("broker_time", TIMESTAMP), ("reason", STRING), ("value_text", STRING)]
)


def with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field at the end."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])
