-- uses: raw_input, checking
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc, landing_path
FROM first_copies
