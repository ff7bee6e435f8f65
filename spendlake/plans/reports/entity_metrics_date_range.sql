-- uses: history
SELECT entity_id, source,
    round_even(sum(impressions), 0)::BIGINT AS total_impressions,
    round_even(sum(clicks), 0)::BIGINT AS total_clicks,
    round(sum(cost), 2) AS total_cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc
FROM history WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY entity_id, source
