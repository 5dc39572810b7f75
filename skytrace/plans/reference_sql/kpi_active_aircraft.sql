-- Reference (DuckDB) for kpi_active_aircraft.
-- uses: parsed, summarizable, summary
SELECT COALESCE(sum(aircraft_count), 0)::BIGINT AS active_aircraft FROM current_rows
