-- uses: raw_input, checking, history, merging
SELECT event_id, row_number() OVER (ORDER BY event_id) AS sort_position, event_date, cost
FROM merged ORDER BY event_id
