-- uses: raw_input, checking
SELECT arrival_id, unnest(['impressions', 'clicks', 'cost']) AS metric,
    unnest([raw.impressions, raw.clicks, raw.cost]) AS text,
    unnest([checked.impressions, checked.clicks, checked.cost]) AS number
FROM raw_events raw JOIN checked USING (arrival_id)
