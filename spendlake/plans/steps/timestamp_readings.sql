-- uses: raw_input, checking
SELECT arrival_id, raw.event_timestamp AS text, checked.event_timestamp AS instant
FROM raw_events raw JOIN checked USING (arrival_id)
