-- Reference (DuckDB) for airspace_grid_density: positioned airborne observations per minute
-- and one-degree cell (named by its south-west corner), with exact distinct aircraft.
-- uses: parsed
SELECT date_trunc('minute', api_event_time) AS window_start,
       date_trunc('minute', api_event_time) + INTERVAL 1 MINUTE AS window_end,
       floor(latitude) AS cell_latitude, floor(longitude) AS cell_longitude,
       count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft
FROM parsed
WHERE icao24 IS NOT NULL AND on_ground IS NOT DISTINCT FROM false AND api_event_time IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2, 3, 4
