SELECT arrival_id, regexp_full_match(event_id, '[\p{Z}\t-\r\x{85}\x{1C}-\x{1F}]*') AS is_blank FROM raw_events
