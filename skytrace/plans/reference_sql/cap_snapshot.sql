-- Reference (DuckDB) for cap_snapshot.
SELECT * FROM (
  SELECT poll_id, time AS api_time, (generate_subscripts(states, 1) - 1)::INTEGER AS state_index, unnest(states) AS raw_state
  FROM poll_snapshots
) WHERE state_index < 500
