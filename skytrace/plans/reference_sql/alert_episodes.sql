-- Reference (DuckDB) for alert_episodes: runs of one aircraft's alerts of one rule in
-- which each alert time follows the previous one by at most 120 s, over the whole history.
-- uses: parsed, alerts
SELECT icao24, alert_type, episode_start, max(api_event_time) AS episode_end, sum(n) AS alerts,
       max(peak) AS peak_velocity_mps, min(lowest) AS lowest_baro_altitude_m
FROM (
  SELECT *, max(CASE WHEN is_start THEN api_event_time END) OVER (
              PARTITION BY icao24, alert_type ORDER BY api_event_time ROWS UNBOUNDED PRECEDING) AS episode_start
  FROM (
    SELECT *, coalesce(epoch_us(api_event_time) - epoch_us(lag(api_event_time) OVER (
                PARTITION BY icao24, alert_type ORDER BY api_event_time)) > 120000000, true) AS is_start
    FROM (
      SELECT icao24, alert_type, api_event_time, count(*) AS n,
             max(CASE WHEN isnan(velocity) THEN NULL ELSE velocity END) AS peak,
             min(CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END) AS lowest
      FROM alerts WHERE api_event_time IS NOT NULL
      GROUP BY icao24, alert_type, api_event_time
    )
  )
)
GROUP BY icao24, alert_type, episode_start
