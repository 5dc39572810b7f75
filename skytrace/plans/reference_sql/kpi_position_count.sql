-- Reference (DuckDB) for kpi_position_count.
-- uses: parsed, positions
SELECT count(*) AS position_count FROM positions
