-- uses: raw_input, checking
SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM raw_events JOIN (SELECT arrival_id, rejection_reason FROM checked WHERE NOT is_valid) USING (arrival_id)
