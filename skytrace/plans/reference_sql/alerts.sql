-- Alerts: one row per airborne observation and matching rule.
alerts AS (
  SELECT 'LOW_ALTITUDE' AS alert_type,
         'Aircraft is airborne below 500m while moving faster than 70 m/s' AS alert_message,
         icao24, callsign, origin_country, longitude, latitude, baro_altitude, geo_altitude,
         velocity, vertical_rate, api_event_time, last_contact_time
  FROM parsed
  WHERE icao24 IS NOT NULL AND on_ground IS NOT DISTINCT FROM false AND baro_altitude < 500 AND velocity > 70
  UNION ALL
  SELECT 'HIGH_SPEED', 'Aircraft speed is above 300 m/s',
         icao24, callsign, origin_country, longitude, latitude, baro_altitude, geo_altitude,
         velocity, vertical_rate, api_event_time, last_contact_time
  FROM parsed
  WHERE icao24 IS NOT NULL AND on_ground IS NOT DISTINCT FROM false AND velocity > 300
)
