-- Reference (DuckDB) for summarizable_states.
-- uses: parsed, summarizable
SELECT kafka_key, kafka_timestamp, icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, api_time, api_time_utc, time_position_utc, last_contact_utc, ingested_at_utc, api_event_time, last_contact_time, ingested_at FROM summarizable
