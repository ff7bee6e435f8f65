-- uses: raw_input, checking, history, merging
SELECT event_date, count(*) > count(arrival_id) AS restated,
    count(*) - count(arrival_id) AS rows_before, count(arrival_id) AS rows_inserted, count(*) AS rows_after,
    coalesce(sum(cost) FILTER (arrival_id IS NULL), 0) AS cost_before, sum(cost) AS cost_after
FROM merged GROUP BY event_date HAVING rows_inserted > 0
