-- Reference (DuckDB) for top_countries_by_count.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, aircraft_count FROM current_rows
ORDER BY aircraft_count DESC, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST LIMIT 12
