-- uses: history
SELECT event_id, event_timestamp, event_date FROM history
