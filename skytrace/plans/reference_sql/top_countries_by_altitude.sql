-- Reference (DuckDB) for top_countries_by_altitude.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, avg_baro_altitude_m FROM current_rows
WHERE avg_baro_altitude_m IS NOT NULL
ORDER BY avg_baro_altitude_m DESC, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, avg_baro_altitude_m ASC NULLS LAST LIMIT 12
