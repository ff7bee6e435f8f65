-- uses: raw_input, checking, history
WITH counted AS (
    SELECT * FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no NULLS FIRST, arrival_id) = 1
)
SELECT event_date, entity_id, source, count(*) AS events,
    sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc
FROM counted GROUP BY event_date, entity_id, source
