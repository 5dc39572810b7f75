-- Reference (DuckDB) for lowest_positions.
-- uses: parsed, positions
SELECT callsign, origin_country, baro_altitude, velocity, vertical_rate, last_contact_time FROM clean_positions
WHERE baro_altitude IS NOT NULL
ORDER BY baro_altitude ASC, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, baro_altitude ASC NULLS LAST, velocity ASC NULLS LAST, vertical_rate ASC NULLS LAST, last_contact_time ASC NULLS LAST LIMIT 15
