-- Reference (DuckDB) for kpi_airborne_count.
-- uses: parsed, positions
SELECT count(*) FILTER (WHERE on_ground IS NOT DISTINCT FROM false) AS airborne_count FROM positions
