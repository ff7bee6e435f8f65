-- uses: history
WITH priced AS (
    SELECT source, date_trunc('week', event_date)::DATE AS week_start, clicks, cpc,
        sum(clicks) OVER (PARTITION BY source, week_start ORDER BY cpc) AS up_to_here,
        sum(clicks) OVER (PARTITION BY source, week_start) AS all_clicks
    FROM history WHERE clicks > 0
)
SELECT source, week_start, count(*) AS events, sum(clicks) AS clicks,
    min(cpc) FILTER (up_to_here >= 0.25 * all_clicks) AS p25_cpc,
    min(cpc) FILTER (up_to_here >= 0.5 * all_clicks) AS p50_cpc,
    min(cpc) FILTER (up_to_here >= 0.75 * all_clicks) AS p75_cpc
FROM priced GROUP BY source, week_start
