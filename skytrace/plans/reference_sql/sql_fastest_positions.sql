-- Reference (DuckDB) for sql_fastest_positions.
-- uses: parsed, positions
SELECT callsign, origin_country, latitude, longitude, CASE WHEN isnan(velocity) THEN velocity ELSE round(velocity::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE END AS speed FROM positions
ORDER BY velocity DESC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, speed ASC NULLS LAST LIMIT 10
