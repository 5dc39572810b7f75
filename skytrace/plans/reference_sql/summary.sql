-- Per-minute, per-country summary of the whole log as one batch, and its enrichment.
summary AS (
  SELECT
    date_trunc('minute', api_event_time) AS window_start,
    date_trunc('minute', api_event_time) + INTERVAL 1 MINUTE AS window_end,
    origin_country,
    count(*) AS aircraft_count,
    avg(baro_altitude) AS avg_baro_altitude_m,
    avg(geo_altitude) AS avg_geo_altitude_m,
    avg(velocity) AS avg_velocity_mps,
    max(velocity) AS max_velocity_mps,
    min(baro_altitude) AS min_baro_altitude_m
  FROM summarizable
  GROUP BY ALL
),
enriched AS (
  SELECT s.window_start, s.window_end, s.origin_country,
         COALESCE(d.region, 'Unknown') AS region, COALESCE(d.continent, 'Unknown') AS continent,
         s.aircraft_count, s.avg_baro_altitude_m, s.avg_geo_altitude_m, s.avg_velocity_mps,
         s.max_velocity_mps, s.min_baro_altitude_m
  FROM summary s LEFT JOIN country_regions d ON s.origin_country = d.country
),
current_rows AS (
  SELECT window_start, window_end, origin_country, region, continent, aircraft_count,
         CASE WHEN isnan(avg_baro_altitude_m) THEN NULL ELSE avg_baro_altitude_m END AS avg_baro_altitude_m,
         CASE WHEN isnan(avg_geo_altitude_m) THEN NULL ELSE avg_geo_altitude_m END AS avg_geo_altitude_m,
         CASE WHEN isnan(avg_velocity_mps) THEN NULL ELSE avg_velocity_mps END AS avg_velocity_mps,
         CASE WHEN isnan(max_velocity_mps) THEN NULL ELSE max_velocity_mps END AS max_velocity_mps,
         CASE WHEN isnan(min_baro_altitude_m) THEN NULL ELSE min_baro_altitude_m END AS min_baro_altitude_m
  FROM enriched
  WHERE window_start = (SELECT max(window_start) FROM enriched)
)
