WITH pairs AS (
    SELECT entity_id, source, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(clicks) / sum(impressions)
        AS ctr
    FROM stored_events GROUP BY entity_id, source HAVING sum(impressions) > 0
)
SELECT *, avg(ctr) OVER channel AS prior_ctr,
    if(var_pop(ctr) OVER channel < 1e-12, 1, greatest(prior_ctr * (1 - prior_ctr) / var_pop(ctr) OVER channel - 1, 1))
        AS prior_strength,
    (clicks + prior_ctr * prior_strength) / (impressions + prior_strength) AS smoothed_ctr
FROM pairs WINDOW channel AS (PARTITION BY source)
