overview AS (
    SELECT count(DISTINCT entity_id) AS total_entities,
        count(DISTINCT source) AS total_sources,
        round_even(coalesce(sum(impressions), 0), 0)::BIGINT AS total_impressions,
        round_even(coalesce(sum(clicks), 0), 0)::BIGINT AS total_clicks,
        round(coalesce(sum(cost), 0), 2) AS total_cost,
        coalesce(total_clicks / nullif(total_impressions, 0), 0) AS overall_ctr,
        coalesce(total_cost / nullif(total_clicks, 0), 0) AS overall_cpc,
        (SELECT source FROM merged GROUP BY source ORDER BY sum(cost) DESC, source NULLS LAST LIMIT 1)
            AS top_source_by_cost
    FROM merged
)
