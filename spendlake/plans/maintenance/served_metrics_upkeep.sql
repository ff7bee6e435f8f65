-- uses: raw_input, checking, history, merging
WITH corrected AS (
    SELECT * FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_id DESC NULLS LAST) = 1
),
staged AS (
    SELECT 'ingest' AS stage, * FROM merged
    UNION ALL BY NAME SELECT unnest(['correct', 'compact']) AS stage, * FROM corrected
    UNION ALL BY NAME SELECT 'expire' AS stage, * FROM corrected WHERE event_date >= DATE '2026-02-24'
)
SELECT stage, entity_id, source, count(*) AS events,
    round_even(sum(impressions), 0)::BIGINT AS total_impressions,
    round_even(sum(clicks), 0)::BIGINT AS total_clicks,
    round(sum(cost), 2) AS total_cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc
FROM staged GROUP BY ALL
