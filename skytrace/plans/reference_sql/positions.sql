-- The position log, and the same with NaN measures read as null.
positions AS (
  SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, geo_altitude,
         velocity, true_track, vertical_rate, on_ground, api_event_time, last_contact_time, ingested_at
  FROM parsed
  WHERE icao24 IS NOT NULL AND api_event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
clean_positions AS (
  SELECT icao24, callsign, origin_country,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
         CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END AS geo_altitude,
         CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
         CASE WHEN isnan(true_track) THEN NULL ELSE true_track END AS true_track,
         CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate,
         on_ground, api_event_time, last_contact_time, ingested_at,
         COALESCE(callsign, icao24) AS display_callsign
  FROM positions
)
