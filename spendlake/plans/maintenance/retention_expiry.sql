-- uses: raw_input, checking, history, notices
WITH records AS (
    SELECT 'events' AS dataset, event_date AS record_date, DATE '2026-02-24' AS first_kept FROM history
    UNION ALL
    SELECT 'quarantine', timezone('UTC', received_at)::DATE, DATE '2026-04-25'
    FROM checked LEFT JOIN notices USING (file_id) WHERE NOT is_valid
)
SELECT dataset, record_date, count(*) AS rows_before, count(*) FILTER (record_date < first_kept) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM records GROUP BY dataset, record_date
