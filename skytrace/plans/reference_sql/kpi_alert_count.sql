-- Reference (DuckDB) for kpi_alert_count.
-- uses: parsed, alerts
SELECT count(*) AS alert_count FROM alerts
