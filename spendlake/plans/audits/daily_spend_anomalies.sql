-- uses: history
WITH days AS (
    SELECT entity_id, event_date, round(sum(cost) * 100)::BIGINT AS cost_cents
    FROM history WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT today.entity_id, today.event_date, today.cost_cents, count(*)::INT AS baseline_days,
    median(earlier.cost_cents::DOUBLE) AS median_cents, mad(earlier.cost_cents::DOUBLE) AS mad_cents
FROM days today JOIN days earlier
    ON earlier.entity_id = today.entity_id AND earlier.event_date BETWEEN today.event_date - 28 AND today.event_date - 1
GROUP BY ALL HAVING baseline_days >= 7 AND mad_cents > 0 AND abs(today.cost_cents - median_cents) > 5 * mad_cents
