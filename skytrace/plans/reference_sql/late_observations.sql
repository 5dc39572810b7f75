-- Reference (DuckDB) for late_observations.
-- uses: parsed, summarizable
SELECT * FROM (
  SELECT msg_offset, icao24, origin_country, api_event_time,
         max(api_event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_event_time,
         (epoch_us(max(api_event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(api_event_time)) / 1e6 AS lateness_seconds
  FROM summarizable
) WHERE lateness_seconds > 120
