-- uses: history
WITH launches AS (
    SELECT entity_id, date_trunc('week', min(event_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_entities
    FROM history WHERE entity_id IS NOT NULL GROUP BY entity_id
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_entities,
    count(DISTINCT entity_id) AS active_entities, active_entities / cohort_entities AS active_share, sum(cost) AS cost
FROM history JOIN launches USING (entity_id) GROUP BY cohort_week, weeks_since, cohort_entities
