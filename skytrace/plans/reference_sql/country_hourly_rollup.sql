-- Reference (DuckDB) for country_hourly_rollup: hourly and daily per-country figures computed
-- straight from the observations, which the rollup of per-minute partials must equal.
-- uses: parsed, summarizable
SELECT 'hour' AS grain, date_trunc('hour', api_event_time) AS period_start,
       date_trunc('hour', api_event_time) + INTERVAL 1 HOUR AS period_end, origin_country,
       count(*) AS observations, avg(baro_altitude) AS avg_baro_altitude_m, avg(geo_altitude) AS avg_geo_altitude_m,
       avg(velocity) AS avg_velocity_mps, max(velocity) AS max_velocity_mps, min(baro_altitude) AS min_baro_altitude_m
FROM summarizable GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'day', date_trunc('day', api_event_time), date_trunc('day', api_event_time) + INTERVAL 1 DAY, origin_country,
       count(*), avg(baro_altitude), avg(geo_altitude), avg(velocity), max(velocity), min(baro_altitude)
FROM summarizable GROUP BY 1, 2, 3, 4
