-- Reference (DuckDB) for latest_state_per_aircraft.
-- uses: parsed
SELECT icao24, callsign, origin_country, latitude, longitude, baro_altitude, velocity, on_ground, api_event_time, last_contact_time, msg_offset
FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY api_event_time DESC, last_contact_time DESC NULLS LAST, msg_offset DESC) AS rn
  FROM parsed
  WHERE icao24 IS NOT NULL AND api_event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE rn = 1
