-- uses: history
WITH days AS (
    SELECT entity_id, source, event_date, ln(sum(cost)) AS x, ln(sum(clicks)) AS y
    FROM history GROUP BY ALL HAVING sum(cost) > 0 AND sum(clicks) > 0
),
lines AS (
    SELECT entity_id, source, count(*)::INT AS fitted_days, covar_pop(y, x) / var_pop(x) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM days GROUP BY entity_id, source HAVING count(*) >= 7 AND var_pop(x) > 1e-6
)
SELECT entity_id, source, fitted_days, if(abs(slope) < 1e-9, 0, slope) AS elasticity, exp(intercept) AS scale FROM lines
