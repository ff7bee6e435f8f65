-- uses: raw_input, checking, notices
SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from, received_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours, count(*) AS backlog_rows
FROM valid JOIN notices USING (file_id) WHERE feed IS NOT NULL
GROUP BY feed, received_at QUALIFY silent_hours > 24
