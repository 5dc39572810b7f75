-- Summarizable observations: identified, airborne, with a country and an event time.
summarizable AS (
  SELECT * FROM parsed
  WHERE icao24 IS NOT NULL AND on_ground IS NOT DISTINCT FROM false
    AND origin_country IS NOT NULL AND api_event_time IS NOT NULL
)
