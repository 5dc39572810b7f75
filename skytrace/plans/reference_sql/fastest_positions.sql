-- Reference (DuckDB) for fastest_positions.
-- uses: parsed, positions
SELECT callsign, origin_country, velocity, baro_altitude, latitude, longitude, last_contact_time FROM clean_positions
ORDER BY velocity DESC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, velocity ASC NULLS LAST, baro_altitude ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, last_contact_time ASC NULLS LAST LIMIT 15
