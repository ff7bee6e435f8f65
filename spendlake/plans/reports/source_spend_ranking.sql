SELECT source, sum(cost) AS source_cost,
    coalesce(source_cost / nullif(sum(source_cost) OVER (), 0), 0) AS cost_share,
    count(DISTINCT entity_id) AS entities,
    row_number() OVER (ORDER BY source_cost DESC, source NULLS LAST)::INT AS spend_rank
FROM stored_events GROUP BY source
