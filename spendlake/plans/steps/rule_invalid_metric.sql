-- uses: raw_input, checking
SELECT arrival_id, raw.impressions, raw.clicks, raw.cost FROM raw_events raw JOIN checked USING (arrival_id)
WHERE (checked.impressions >= 0 AND checked.clicks >= 0 AND checked.cost >= 0) IS NOT TRUE
