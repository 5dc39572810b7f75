-- Reference (DuckDB) for recent_alerts.
-- uses: parsed, alerts
SELECT alert_type, callsign, origin_country,
       CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
       CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity, api_event_time
FROM alerts
ORDER BY api_event_time DESC NULLS LAST, alert_type ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST, baro_altitude ASC NULLS LAST, velocity ASC NULLS LAST, api_event_time ASC NULLS LAST LIMIT 25
