-- Reference (DuckDB) for quarantined_messages.
-- uses: parsed
SELECT m.msg_offset, m.broker_time::TIMESTAMP AS broker_time,
       CASE WHEN d.j IS NULL THEN 'unparseable' ELSE 'no_icao24' END AS reason,
       decode(m.value) AS value_text
FROM state_messages m JOIN decoded d USING (msg_offset) JOIN parsed p USING (msg_offset)
WHERE p.icao24 IS NULL
