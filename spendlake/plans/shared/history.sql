history AS (
    SELECT *,
        timezone('UTC', event_timestamp)::DATE AS event_date,
        coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
        coalesce(cost / nullif(clicks, 0), 0) AS cpc
    FROM stored_events
)
