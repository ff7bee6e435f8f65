SELECT source, country,
    row_number() OVER (PARTITION BY source, country ORDER BY round(sum(cost), 2) DESC, entity_id)::INT AS spend_rank,
    entity_id, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc,
    coalesce(sum(cost) / nullif(sum(sum(cost)) OVER (PARTITION BY source, country), 0), 0) AS cost_share
FROM stored_events WHERE entity_id IS NOT NULL
GROUP BY source, country, entity_id QUALIFY spend_rank <= 3
