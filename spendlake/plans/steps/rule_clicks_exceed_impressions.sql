-- uses: raw_input, checking
SELECT arrival_id, raw.impressions, raw.clicks FROM raw_events raw JOIN checked USING (arrival_id)
WHERE checked.clicks > checked.impressions
