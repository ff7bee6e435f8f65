-- uses: raw_input, checking
SELECT event_id FROM valid EXCEPT SELECT event_id FROM stored_events
