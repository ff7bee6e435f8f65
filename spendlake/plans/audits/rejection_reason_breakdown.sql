-- uses: raw_input, checking, notices
WITH reasons AS (
    SELECT *, unnest(string_split(rejection_reason, '; ')) AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_no, feed) AS all_rows FROM checked LEFT JOIN notices
        USING (file_id))
    WHERE NOT is_valid
)
SELECT batch_no, feed, reason, count(*) AS rejected_rows, count(*) FILTER (reason = rejection_reason)
    AS sole_reason_rows,
    count(DISTINCT file_id) AS files, count(*) / max(all_rows) AS row_share
FROM reasons GROUP BY batch_no, feed, reason
