WITH channels AS (
    SELECT entity_id, source, sum(cost) AS spend, spend / sum(spend) OVER (PARTITION BY entity_id) AS share
    FROM stored_events GROUP BY entity_id, source
)
SELECT entity_id, sum(spend) AS cost, (count(*) FILTER (share > 0))::INT AS paid_sources,
    first(source ORDER BY round(spend, 2) DESC, source NULLS LAST) AS top_source,
    first(share ORDER BY round(spend, 2) DESC, source NULLS LAST) AS top_share,
    sum(share * share) AS concentration
FROM channels GROUP BY entity_id HAVING sum(spend) > 0
