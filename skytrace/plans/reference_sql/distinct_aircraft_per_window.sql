-- Reference (DuckDB) for distinct_aircraft_per_window.
-- uses: parsed, summarizable
SELECT date_trunc('minute', api_event_time) AS window_start,
       date_trunc('minute', api_event_time) + INTERVAL 1 MINUTE AS window_end,
       origin_country, count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft
FROM summarizable GROUP BY ALL
