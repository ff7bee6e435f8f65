counters AS (
    SELECT count(*) AS records_read,
        count(*) FILTER (is_valid) AS records_valid,
        count(*) FILTER (NOT is_valid) AS records_invalid,
        count(DISTINCT event_id) FILTER (is_valid) AS records_after_deduplication,
        records_valid - records_after_deduplication AS duplicates_removed,
        (SELECT count(*) FROM merged) - (SELECT count(*) FROM unseen) AS records_existing,
        (SELECT count(*) FROM unseen) AS records_inserted,
        (SELECT count(*) FROM merged) AS records_written
    FROM checked
),
table_totals AS (
    SELECT trunc(sum(impressions))::BIGINT AS total_impressions,
        trunc(sum(clicks))::BIGINT AS total_clicks,
        round(sum(cost), 2) AS total_cost,
        replace(strftime(timezone('UTC', min(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
            AS min_event_timestamp,
        replace(strftime(timezone('UTC', max(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
            AS max_event_timestamp
    FROM merged
)
