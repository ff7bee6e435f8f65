-- uses: raw_input, checking, history
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc, batch_no, arrival_id
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid WHERE batch_no <> 4)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no NULLS FIRST, arrival_id) = 1
