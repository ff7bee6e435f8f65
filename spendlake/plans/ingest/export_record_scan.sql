-- uses: export_input, checking
SELECT export_id, line_no, event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    CASE WHEN NOT list_contains(missing_tokens, note) THEN note END AS note, shape
FROM present
