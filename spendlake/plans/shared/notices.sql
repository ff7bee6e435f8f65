notices AS (
    SELECT DISTINCT file_id, feed, received_at FROM deliveries
)
