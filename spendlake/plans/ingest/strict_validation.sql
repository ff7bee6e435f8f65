-- uses: raw_input, checking
SELECT file_id, count(*) AS records_read, bool_and(is_valid) AS passed,
    CASE WHEN count(event_id) < count(*) THEN 'event_id must be present'
        WHEN count(impressions) < count(*) THEN 'impressions must be numeric'
        WHEN min(impressions) < 0 THEN 'impressions must be >= 0'
        WHEN count(clicks) < count(*) THEN 'clicks must be numeric'
        WHEN min(clicks) < 0 THEN 'clicks must be >= 0'
        WHEN count(cost) < count(*) THEN 'cost must be numeric'
        WHEN min(cost) < 0 THEN 'cost must be >= 0'
        WHEN max(clicks - impressions) > 0 THEN 'clicks must be <= impressions'
        WHEN count(event_timestamp) < count(*) THEN 'event_timestamp must be parseable' END AS error_message
FROM checked GROUP BY file_id
