outcomes AS (
    SELECT *,
        CASE WHEN is_valid THEN min(arrival_id) OVER (PARTITION BY event_id, is_valid) END AS first_arrival_id,
        CASE WHEN NOT is_valid THEN 'rejected'
            WHEN arrival_id > first_arrival_id THEN 'duplicate'
            WHEN event_id IN (SELECT event_id FROM stored_events) THEN 'already_stored'
            ELSE 'insert' END AS outcome
    FROM checked
)
