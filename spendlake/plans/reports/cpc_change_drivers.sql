-- uses: history
WITH periods AS (
    SELECT entity_id, source, event_date >= DATE '2026-03-16' AS is_after, sum(clicks) AS clicks, sum(cost) AS cost
    FROM history
    WHERE clicks > 0 AND entity_id IS NOT NULL AND event_date BETWEEN DATE '2026-02-16' AND DATE '2026-04-12'
    GROUP BY ALL
),
repriced AS (
    SELECT earlier.entity_id, sum(earlier.cost) / sum(earlier.clicks) AS cpc_before,
        sum(earlier.clicks * coalesce(later.cost / later.clicks, earlier.cost / earlier.clicks)) / sum(earlier.clicks)
            AS cpc_same_mix
    FROM periods earlier LEFT JOIN periods later
        ON later.is_after AND later.entity_id = earlier.entity_id AND later.source IS NOT DISTINCT FROM earlier.source
    WHERE NOT earlier.is_after GROUP BY ALL
)
SELECT * FROM repriced
JOIN (SELECT entity_id, sum(cost) / sum(clicks) AS cpc_after FROM periods WHERE is_after GROUP BY ALL) USING (entity_id)
