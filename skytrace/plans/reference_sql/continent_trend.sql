-- Reference (DuckDB) for continent_trend.
-- uses: parsed, summarizable, summary
SELECT window_start, continent, sum(aircraft_count)::BIGINT AS aircraft_count FROM enriched
WHERE window_start IS NOT NULL GROUP BY ALL
ORDER BY window_start ASC NULLS LAST, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST
