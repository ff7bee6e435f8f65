-- uses: raw_input, checking, history, merging
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc, creative, landing_path
FROM merged ORDER BY event_id
