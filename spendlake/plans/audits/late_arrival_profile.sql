-- uses: raw_input, checking, history, merging, notices
WITH lags AS (
    SELECT batch_no, feed, cost, (timezone('UTC', received_at)::DATE - event_date)::INT AS days,
        count(*) OVER (PARTITION BY batch_no, feed ORDER BY days) AS up_to_here,
        count(*) OVER (PARTITION BY batch_no, feed) AS in_feed
    FROM unseen JOIN notices USING (file_id)
)
SELECT batch_no, feed, count(*) AS events,
    count(*) FILTER (days > 1) AS late_events, count(*) FILTER (days < 0) AS future_events,
    min(days) FILTER (up_to_here * 2 >= in_feed) AS median_lag_days,
    min(days) FILTER (up_to_here * 20 >= in_feed * 19) AS p95_lag_days,
    coalesce(sum(cost) FILTER (days > 1), 0) AS late_cost
FROM lags GROUP BY batch_no, feed
