-- uses: history
WITH weeks AS (
    SELECT entity_id, date_trunc('week', event_date)::DATE AS week_start, round(sum(cost) * 100)::BIGINT AS cents
    FROM history WHERE entity_id IS NOT NULL GROUP BY ALL
)
SELECT entity_id, week_start, coalesce(cents, 0) AS cost_cents, coalesce(earlier, 0) AS previous_cost_cents,
    cost_cents - previous_cost_cents AS change_cents,
    row_number() OVER (PARTITION BY week_start ORDER BY abs(change_cents) DESC, entity_id) AS mover_rank
FROM weeks FULL JOIN (SELECT entity_id, week_start + 7 AS week_start, cents AS earlier FROM weeks)
    USING (entity_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
