-- uses: history
SELECT event_date, count(*) AS events, count(DISTINCT entity_id) AS entities,
    sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp
FROM history GROUP BY event_date
