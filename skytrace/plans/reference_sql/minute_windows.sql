-- Reference (DuckDB) for minute_windows.
-- uses: parsed, summarizable
SELECT kafka_key, icao24, origin_country, api_event_time,
       date_trunc('minute', api_event_time) AS window_start,
       date_trunc('minute', api_event_time) + INTERVAL 1 MINUTE AS window_end
FROM summarizable
