-- Reference (DuckDB) for kpi_country_count.
-- uses: parsed, summarizable, summary
SELECT count(DISTINCT origin_country) AS country_count FROM current_rows
