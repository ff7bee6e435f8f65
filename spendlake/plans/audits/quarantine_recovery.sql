-- uses: raw_input, checking
SELECT event_id, count(*) FILTER (NOT is_valid) AS rejected_rows,
    min(arrival_id) FILTER (NOT is_valid) AS first_rejected_arrival_id,
    min(arrival_id) FILTER (is_valid) AS first_valid_arrival_id,
    CASE WHEN event_id IN (SELECT event_id FROM stored_events) THEN 'stored'
        WHEN first_valid_arrival_id IS NULL THEN 'lost'
        WHEN first_valid_arrival_id > first_rejected_arrival_id THEN 'recovered'
        ELSE 'accepted_before' END AS status
FROM checked WHERE event_id IS NOT NULL GROUP BY event_id HAVING rejected_rows > 0
