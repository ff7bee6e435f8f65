SELECT entity_id, row_number() OVER by_spend AS spend_rank, cost,
    coalesce(cost / nullif(sum(cost) OVER (), 0), 0) AS cost_share,
    coalesce(sum(cost) OVER by_spend / nullif(sum(cost) OVER (), 0), 0) AS cumulative_share
FROM (SELECT entity_id, sum(cost) AS cost FROM stored_events WHERE entity_id IS NOT NULL GROUP BY entity_id)
WINDOW by_spend AS (ORDER BY round(cost, 2) DESC, entity_id)
