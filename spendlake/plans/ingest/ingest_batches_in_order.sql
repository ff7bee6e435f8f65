-- uses: raw_input, checking
WITH marked AS (
    SELECT *, is_valid AND event_id NOT IN (SELECT event_id FROM stored_events)
        AND row_number() OVER (PARTITION BY event_id, is_valid ORDER BY batch_no, arrival_id) = 1 AS is_inserted
    FROM checked
),
runs AS (
    SELECT batch_no, count(*) AS records_read,
        count(*) FILTER (is_valid) AS records_valid,
        count(*) FILTER (NOT is_valid) AS records_invalid,
        count(DISTINCT event_id) FILTER (is_valid) AS records_after_deduplication,
        records_valid - records_after_deduplication AS duplicates_removed,
        count(*) FILTER (is_inserted) AS inserted,
        coalesce(sum(cost) FILTER (is_inserted), 0) AS added_cost
    FROM marked GROUP BY batch_no
)
SELECT * EXCLUDE (inserted, added_cost),
    ((SELECT count(*) FROM stored_events) + sum(inserted) OVER so_far - inserted)::BIGINT AS records_existing,
    inserted AS records_inserted,
    ((SELECT count(*) FROM stored_events) + sum(inserted) OVER so_far)::BIGINT AS records_written,
    round((SELECT coalesce(sum(cost), 0) FROM stored_events) + sum(added_cost) OVER so_far, 2) AS total_cost
FROM runs WINDOW so_far AS (ORDER BY batch_no)
