-- uses: raw_input, checking, history
WITH lined_up AS (
    SELECT *, (entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp) AS content
    FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid)
)
SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    event_date, ctr, cpc,
    CASE WHEN first(arrival_id) OVER line_up IS NOT NULL THEN 'inserted'
        WHEN first(content) OVER line_up IS DISTINCT FROM content THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM lined_up WINDOW line_up AS (PARTITION BY event_id ORDER BY arrival_id NULLS FIRST)
QUALIFY lead(arrival_id) OVER line_up IS NULL
