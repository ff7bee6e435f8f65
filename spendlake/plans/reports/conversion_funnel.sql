SELECT entity_id, source, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    coalesce(conversions / nullif(sum(clicks), 0), 0) AS conversion_rate,
    coalesce(sum(cost) / nullif(conversions, 0), 0) AS cost_per_conversion,
    coalesce(sum(cost) FILTER (clicks = 0), 0) AS clickless_cost
FROM stored_events GROUP BY entity_id, source
