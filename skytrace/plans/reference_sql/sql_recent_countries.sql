-- Reference (DuckDB) for sql_recent_countries.
-- uses: parsed, summarizable, summary
SELECT origin_country, region, continent, aircraft_count, CASE WHEN isnan(avg_velocity_mps) THEN avg_velocity_mps ELSE round(avg_velocity_mps::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE END AS avg_speed FROM enriched
ORDER BY window_start DESC NULLS LAST, aircraft_count DESC NULLS LAST, origin_country ASC NULLS LAST, region ASC NULLS LAST, continent ASC NULLS LAST, aircraft_count ASC NULLS LAST, avg_speed ASC NULLS LAST LIMIT 10
