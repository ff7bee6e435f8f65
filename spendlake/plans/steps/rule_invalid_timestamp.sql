-- uses: raw_input, checking
SELECT arrival_id, raw.event_timestamp FROM raw_events raw JOIN checked USING (arrival_id)
WHERE checked.event_timestamp IS NULL
