WITH gaps AS (
    SELECT *, (entity_id, source, event_type, country, impressions, clicks, cost) AS content,
        coalesce(epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER alike > 10000000, true) AS starts_chain
    FROM stored_events WINDOW alike AS (PARTITION BY content ORDER BY event_timestamp, event_id)
),
chains AS (
    SELECT *, sum(starts_chain::INT) OVER (PARTITION BY content ORDER BY event_timestamp, event_id) AS chain_no
    FROM gaps
)
SELECT event_id, first(event_id) OVER in_chain AS first_event_id,
    (epoch_us(event_timestamp) - first(epoch_us(event_timestamp)) OVER in_chain) / 1e6 AS delay_seconds, cost
FROM chains WINDOW in_chain AS (PARTITION BY content, chain_no ORDER BY event_timestamp, event_id)
QUALIFY NOT starts_chain
