-- uses: raw_input, checking, notices
WITH windowed AS (
    SELECT feed, is_valid, to_timestamp((floor(epoch(received_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
        AS window_start
    FROM checked JOIN notices USING (file_id)
)
SELECT feed, window_start, count(*) AS records_read, count(*) FILTER (NOT is_valid) AS records_invalid,
    records_invalid / records_read AS invalid_share
FROM windowed GROUP BY feed, window_start HAVING records_read >= 20 AND records_invalid * 10 > records_read
