-- Reference (DuckDB) for country_table.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, aircraft_count, avg_baro_altitude_m, avg_velocity_mps, max_velocity_mps
FROM current_rows
ORDER BY aircraft_count DESC, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST, avg_baro_altitude_m ASC NULLS LAST, avg_velocity_mps ASC NULLS LAST, max_velocity_mps ASC NULLS LAST
