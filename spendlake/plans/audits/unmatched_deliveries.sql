-- uses: raw_input, checking
SELECT file_id, feed, file_name, received_at,
    CASE WHEN received_at IS NULL THEN 'unannounced' WHEN count(arrival_id) = 0 THEN 'empty' ELSE 'unusable' END
        AS finding,
    count(arrival_id) AS raw_rows
FROM (SELECT DISTINCT * FROM deliveries) FULL JOIN checked USING (file_id)
GROUP BY file_id, feed, file_name, received_at HAVING received_at IS NULL OR count(*) FILTER (is_valid) = 0
