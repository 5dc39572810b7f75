-- Reference (DuckDB) for sql_top_enriched.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, aircraft_count FROM enriched
ORDER BY aircraft_count DESC NULLS LAST, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST LIMIT 10
