-- uses: raw_input, checking
SELECT arrival_id, raw.event_id FROM raw_events raw JOIN checked USING (arrival_id) WHERE checked.event_id IS NULL
