-- Reference (DuckDB) for sql_recent_alerts.
-- uses: parsed, alerts
SELECT alert_type, callsign, origin_country, CASE WHEN isnan(baro_altitude) THEN baro_altitude ELSE round(baro_altitude::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE END AS altitude_m, CASE WHEN isnan(velocity) THEN velocity ELSE round(velocity::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE END AS speed FROM alerts
ORDER BY api_event_time DESC NULLS LAST, alert_type ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, altitude_m ASC NULLS LAST, speed ASC NULLS LAST LIMIT 10
