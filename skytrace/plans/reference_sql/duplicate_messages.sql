-- Reference (DuckDB) for duplicate_messages.
SELECT decode(key) AS msg_key, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies
FROM state_messages GROUP BY key, value HAVING count(*) >= 2
