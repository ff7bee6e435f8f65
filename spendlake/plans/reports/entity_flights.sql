-- uses: history
WITH runs AS (
    SELECT *, event_date - dense_rank() OVER (PARTITION BY entity_id ORDER BY event_date)::INT AS run
    FROM history WHERE entity_id IS NOT NULL
)
SELECT entity_id, (row_number() OVER in_order)::INT AS flight_no,
    min(event_date) AS first_date, max(event_date) AS last_date,
    (first_date - lag(last_date) OVER in_order - 1)::INT AS pause_days,
    sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc
FROM runs GROUP BY entity_id, run WINDOW in_order AS (PARTITION BY entity_id ORDER BY run)
