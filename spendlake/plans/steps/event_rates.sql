-- uses: history
SELECT event_id, ctr, cpc FROM history
