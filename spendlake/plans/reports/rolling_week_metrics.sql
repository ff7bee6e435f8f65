-- uses: history
SELECT entity_id, source, event_date, (count(*) OVER last_week)::INT AS active_days,
    sum(shown) OVER last_week AS impressions, sum(clicked) OVER last_week AS clicks, sum(spent) OVER last_week AS cost,
    coalesce(clicks / nullif(impressions, 0), 0) AS ctr, coalesce(cost / nullif(clicks, 0), 0) AS cpc,
    sum(spent) OVER (PARTITION BY entity_id, source ORDER BY event_date) AS cost_to_date
FROM (
    SELECT entity_id, source, event_date, sum(impressions) AS shown, sum(clicks) AS clicked, sum(cost) AS spent
    FROM history GROUP BY ALL)
WINDOW last_week AS (PARTITION BY entity_id, source ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
