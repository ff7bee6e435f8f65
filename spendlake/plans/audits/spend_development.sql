-- uses: raw_input, checking, history
WITH counted AS (
    SELECT * FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no NULLS FIRST, arrival_id) = 1
)
SELECT event_date, batch_no, count(*) AS added_events, sum(cost) AS added_cost,
    sum(added_cost) OVER (PARTITION BY event_date ORDER BY batch_no NULLS FIRST) AS known_cost,
    coalesce(known_cost / nullif(sum(added_cost) OVER (PARTITION BY event_date), 0), 0) AS known_share
FROM counted GROUP BY event_date, batch_no
