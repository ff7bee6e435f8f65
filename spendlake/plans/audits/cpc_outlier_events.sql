-- uses: history
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY source, country) AS n,
        row_number() OVER (PARTITION BY source, country ORDER BY cpc) AS place
    FROM history WHERE clicks > 0
)
SELECT event_id, entity_id, source, country, cost, cpc,
    max(cpc) FILTER (place = (n + 1) // 2) OVER (PARTITION BY source, country) AS market_median_cpc
FROM placed QUALIFY n >= 20 AND market_median_cpc > 0 AND cpc > 8 * market_median_cpc
