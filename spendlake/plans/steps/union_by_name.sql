-- uses: raw_input, checking, history
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc, creative, landing_path
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM first_copies)
