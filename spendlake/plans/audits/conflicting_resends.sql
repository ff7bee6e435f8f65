-- uses: raw_input, checking, copies
WITH accepted AS (
    SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_id NULLS FIRST) = 1
)
SELECT valid.arrival_id, event_id, if(accepted.arrival_id IS NULL, 'stored', 'raw') AS accepted_from,
    concat_ws(',',
        CASE WHEN valid.entity_id IS DISTINCT FROM accepted.entity_id THEN 'entity_id' END,
        CASE WHEN valid.source IS DISTINCT FROM accepted.source THEN 'source' END,
        CASE WHEN valid.event_type IS DISTINCT FROM accepted.event_type THEN 'event_type' END,
        CASE WHEN valid.country IS DISTINCT FROM accepted.country THEN 'country' END,
        CASE WHEN valid.impressions IS DISTINCT FROM accepted.impressions THEN 'impressions' END,
        CASE WHEN valid.clicks IS DISTINCT FROM accepted.clicks THEN 'clicks' END,
        CASE WHEN valid.cost IS DISTINCT FROM accepted.cost THEN 'cost' END,
        CASE WHEN valid.event_timestamp IS DISTINCT FROM accepted.event_timestamp
            THEN 'event_timestamp' END) AS changed_fields,
    accepted.cost AS accepted_cost, valid.cost AS resent_cost
FROM valid JOIN accepted USING (event_id) WHERE changed_fields <> ''
