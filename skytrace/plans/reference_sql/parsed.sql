-- Reference (DuckDB) for the parsed message log: each message decoded as the
-- stream jobs decode it. Other reference queries start from these CTEs.
-- Run with the session zone set to UTC.
decoded AS (
  SELECT
    msg_offset,
    decode(key) AS kafka_key,
    broker_time::TIMESTAMP AS kafka_timestamp,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS j
  FROM state_messages
),
fields AS (
  SELECT
    msg_offset,
    kafka_key,
    kafka_timestamp,
    CASE json_type(j, '$.icao24') WHEN 'VARCHAR' THEN json_extract_string(j, '$.icao24') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.icao24')::VARCHAR END AS icao24,
    CASE json_type(j, '$.callsign') WHEN 'VARCHAR' THEN json_extract_string(j, '$.callsign') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.callsign')::VARCHAR END AS callsign,
    CASE json_type(j, '$.origin_country') WHEN 'VARCHAR' THEN json_extract_string(j, '$.origin_country') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.origin_country')::VARCHAR END AS origin_country,
    CASE WHEN json_type(j, '$.time_position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.time_position') AS BIGINT) END AS time_position,
    CASE WHEN json_type(j, '$.last_contact') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.last_contact') AS BIGINT) END AS last_contact,
    CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.longitude')::DOUBLE WHEN json_type(j, '$.longitude') = 'VARCHAR' AND json_extract_string(j, '$.longitude') = 'NaN' THEN 'NaN'::DOUBLE END AS longitude,
    CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.latitude')::DOUBLE WHEN json_type(j, '$.latitude') = 'VARCHAR' AND json_extract_string(j, '$.latitude') = 'NaN' THEN 'NaN'::DOUBLE END AS latitude,
    CASE WHEN json_type(j, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.baro_altitude')::DOUBLE WHEN json_type(j, '$.baro_altitude') = 'VARCHAR' AND json_extract_string(j, '$.baro_altitude') = 'NaN' THEN 'NaN'::DOUBLE END AS baro_altitude,
    CASE WHEN json_type(j, '$.on_ground') = 'BOOLEAN' THEN json_extract(j, '$.on_ground')::BOOLEAN END AS on_ground,
    CASE WHEN json_type(j, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.velocity')::DOUBLE WHEN json_type(j, '$.velocity') = 'VARCHAR' AND json_extract_string(j, '$.velocity') = 'NaN' THEN 'NaN'::DOUBLE END AS velocity,
    CASE WHEN json_type(j, '$.true_track') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.true_track')::DOUBLE WHEN json_type(j, '$.true_track') = 'VARCHAR' AND json_extract_string(j, '$.true_track') = 'NaN' THEN 'NaN'::DOUBLE END AS true_track,
    CASE WHEN json_type(j, '$.vertical_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.vertical_rate')::DOUBLE WHEN json_type(j, '$.vertical_rate') = 'VARCHAR' AND json_extract_string(j, '$.vertical_rate') = 'NaN' THEN 'NaN'::DOUBLE END AS vertical_rate,
    CASE json_type(j, '$.sensors') WHEN 'VARCHAR' THEN json_extract_string(j, '$.sensors') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.sensors')::VARCHAR END AS sensors,
    CASE WHEN json_type(j, '$.geo_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.geo_altitude')::DOUBLE WHEN json_type(j, '$.geo_altitude') = 'VARCHAR' AND json_extract_string(j, '$.geo_altitude') = 'NaN' THEN 'NaN'::DOUBLE END AS geo_altitude,
    CASE json_type(j, '$.squawk') WHEN 'VARCHAR' THEN json_extract_string(j, '$.squawk') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.squawk')::VARCHAR END AS squawk,
    CASE WHEN json_type(j, '$.spi') = 'BOOLEAN' THEN json_extract(j, '$.spi')::BOOLEAN END AS spi,
    CASE WHEN json_type(j, '$.position_source') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.position_source') AS INTEGER) END AS position_source,
    CASE WHEN json_type(j, '$.api_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.api_time') AS BIGINT) END AS api_time,
    CASE json_type(j, '$.api_time_utc') WHEN 'VARCHAR' THEN json_extract_string(j, '$.api_time_utc') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.api_time_utc')::VARCHAR END AS api_time_utc,
    CASE json_type(j, '$.time_position_utc') WHEN 'VARCHAR' THEN json_extract_string(j, '$.time_position_utc') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.time_position_utc')::VARCHAR END AS time_position_utc,
    CASE json_type(j, '$.last_contact_utc') WHEN 'VARCHAR' THEN json_extract_string(j, '$.last_contact_utc') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.last_contact_utc')::VARCHAR END AS last_contact_utc,
    CASE json_type(j, '$.ingested_at_utc') WHEN 'VARCHAR' THEN json_extract_string(j, '$.ingested_at_utc') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.ingested_at_utc')::VARCHAR END AS ingested_at_utc
  FROM decoded
),
parsed AS (
  SELECT
    *,
    COALESCE(try_strptime(api_time_utc, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])::TIMESTAMP, try_strptime(api_time_utc, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS api_event_time,
    COALESCE(try_strptime(last_contact_utc, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])::TIMESTAMP, try_strptime(last_contact_utc, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS last_contact_time,
    COALESCE(try_strptime(ingested_at_utc, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])::TIMESTAMP, try_strptime(ingested_at_utc, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS ingested_at
  FROM fields
)
