-- uses: raw_input, checking
SELECT arrival_id, nullif(COLUMNS(* EXCLUDE (arrival_id, batch_no, file_id)), '')
FROM raw_events JOIN (SELECT arrival_id, rejection_reason FROM checked WHERE NOT is_valid) USING (arrival_id)
