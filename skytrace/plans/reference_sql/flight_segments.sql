-- Reference (DuckDB) for flight_segments: each aircraft's positioned airborne instants split
-- where the next instant comes more than 600 s later; an instant's position is its earliest
-- message's; haversine legs on a 6371.0088 km sphere.
-- uses: parsed
SELECT icao24, flight_start, max(api_event_time) AS flight_end,
       (epoch_us(max(api_event_time)) - epoch_us(flight_start)) / 1e6 AS duration_s,
       sum(n) AS observations, sum(leg) AS distance_km, max(top) AS top_baro_altitude_m
FROM (
  SELECT *,
         CASE WHEN flight_start < api_event_time THEN
           2 * 6371.0088 * asin(least(1.0, sqrt(
             pow(sin((radians(latitude) - radians(prev_lat)) / 2), 2)
             + cos(radians(prev_lat)) * cos(radians(latitude))
               * pow(sin((radians(longitude) - radians(prev_lon)) / 2), 2))))
         ELSE 0.0 END AS leg
  FROM (
    SELECT *, max(CASE WHEN is_start THEN api_event_time END) OVER (
                PARTITION BY icao24 ORDER BY api_event_time ROWS UNBOUNDED PRECEDING) AS flight_start
    FROM (
      SELECT *,
             coalesce(epoch_us(api_event_time) - epoch_us(lag(api_event_time) OVER w) > 600000000, true) AS is_start,
             lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
      FROM (
        SELECT icao24, api_event_time, count(*) AS n,
               arg_min(latitude, msg_offset) AS latitude, arg_min(longitude, msg_offset) AS longitude,
               max(CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END) AS top
        FROM parsed
        WHERE icao24 IS NOT NULL AND on_ground IS NOT DISTINCT FROM false AND api_event_time IS NOT NULL
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
        GROUP BY icao24, api_event_time
      )
      WINDOW w AS (PARTITION BY icao24 ORDER BY api_event_time)
    )
  )
)
GROUP BY icao24, flight_start
