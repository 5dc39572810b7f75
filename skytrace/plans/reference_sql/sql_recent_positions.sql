-- Reference (DuckDB) for sql_recent_positions.
-- uses: parsed, positions
SELECT callsign, origin_country, CASE WHEN isnan(latitude) THEN latitude ELSE round(latitude::VARCHAR::DECIMAL(38, 12), 4)::DOUBLE END AS lat, CASE WHEN isnan(longitude) THEN longitude ELSE round(longitude::VARCHAR::DECIMAL(38, 12), 4)::DOUBLE END AS lon, CASE WHEN isnan(velocity) THEN velocity ELSE round(velocity::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE END AS speed FROM positions
ORDER BY api_event_time DESC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST, speed ASC NULLS LAST LIMIT 10
