WITH gaps AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER in_time > 1800000000 AS after_silence
    FROM stored_events WHERE entity_id IS NOT NULL WINDOW in_time AS (PARTITION BY entity_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY entity_id ORDER BY event_timestamp) AS session_no
    FROM gaps
)
SELECT entity_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS events, sum(clicks) AS clicks, sum(cost) AS cost
FROM numbered GROUP BY entity_id, session_no
