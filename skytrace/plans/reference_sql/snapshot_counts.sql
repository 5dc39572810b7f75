-- Reference (DuckDB) for snapshot_counts.
SELECT poll_id, time AS api_time, COALESCE(len(states), 0)::INTEGER AS api_records,
       least(COALESCE(len(states), 0), 500)::INTEGER AS published
FROM poll_snapshots
