-- Reference (DuckDB) for top_countries_by_speed.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, avg_velocity_mps FROM current_rows
ORDER BY avg_velocity_mps DESC NULLS LAST, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, avg_velocity_mps ASC NULLS LAST LIMIT 12
