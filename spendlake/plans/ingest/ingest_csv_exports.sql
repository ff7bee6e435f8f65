-- uses: export_input, checking, history, merging
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc
FROM merged
