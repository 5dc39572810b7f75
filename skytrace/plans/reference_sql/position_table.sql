-- Reference (DuckDB) for position_table.
-- uses: parsed, positions
SELECT icao24, callsign, origin_country, latitude, longitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate, on_ground, last_contact_time
FROM clean_positions
ORDER BY last_contact_time DESC NULLS LAST, icao24 ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, baro_altitude ASC NULLS LAST, geo_altitude ASC NULLS LAST, velocity ASC NULLS LAST, true_track ASC NULLS LAST, vertical_rate ASC NULLS LAST, on_ground ASC NULLS LAST, last_contact_time ASC NULLS LAST
