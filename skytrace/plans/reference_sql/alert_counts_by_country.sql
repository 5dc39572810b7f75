-- Reference (DuckDB) for alert_counts_by_country.
-- uses: parsed, alerts
SELECT origin_country, alert_type, count(*) AS alerts, count(DISTINCT icao24) AS aircraft
FROM alerts GROUP BY ALL
