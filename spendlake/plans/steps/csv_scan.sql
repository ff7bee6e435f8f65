-- uses: export_input, checking
SELECT export_id, record_no AS line_no,
    event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp, shape
FROM present JOIN (
    SELECT export_id, line_no, row_number() OVER (PARTITION BY export_id ORDER BY line_no) AS record_no
    FROM export_lines
) USING (export_id, line_no)
