-- Reference (DuckDB) for kpi_fastest_speed.
-- uses: parsed, positions
SELECT COALESCE(max(velocity), 0.0) AS fastest_speed FROM clean_positions
