-- uses: raw_input, checking
WITH running AS (
    SELECT entity_id, arrival_id, event_id, sum(cost) OVER (PARTITION BY entity_id ORDER BY arrival_id) AS running_cost
    FROM first_copies WHERE entity_id IS NOT NULL
)
SELECT entity_id, (10 ** exponent)::BIGINT AS milestone, arrival_id, event_id, running_cost
FROM running JOIN range(2, 19) powers(exponent) ON round(running_cost, 2) >= 10 ** exponent
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY entity_id, exponent)
