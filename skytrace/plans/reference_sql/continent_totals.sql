-- Reference (DuckDB) for continent_totals.
-- uses: parsed, summarizable, summary
SELECT continent, sum(aircraft_count)::BIGINT AS aircraft_count FROM current_rows GROUP BY continent
ORDER BY aircraft_count DESC, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST
