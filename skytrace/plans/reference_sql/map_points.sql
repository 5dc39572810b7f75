-- Reference (DuckDB) for map_points.
-- uses: parsed, positions
SELECT display_callsign, origin_country, baro_altitude, velocity, latitude, longitude,
       printf('%.1f m/s', round_even(COALESCE(velocity, 0.0) * 10, 0) / 10) AS speed_label,
       least(greatest(COALESCE(velocity, 10.0), 10.0), 350.0) AS map_size
FROM clean_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
