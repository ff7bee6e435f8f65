-- uses: history
SELECT event_id, event_date FROM history
