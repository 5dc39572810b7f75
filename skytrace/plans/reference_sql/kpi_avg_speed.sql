-- Reference (DuckDB) for kpi_avg_speed.
-- uses: parsed, summarizable, summary
SELECT COALESCE(avg(avg_velocity_mps), 0.0) AS avg_speed FROM current_rows
