SELECT arrival_id, batch_no, file_id, nullif(COLUMNS(* EXCLUDE (arrival_id, batch_no, file_id)), '') FROM raw_events
