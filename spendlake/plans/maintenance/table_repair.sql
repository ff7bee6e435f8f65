SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp,
    timezone('UTC', event_timestamp)::DATE AS event_date,
    coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
    coalesce(cost / nullif(clicks, 0), 0) AS cpc,
    row_id
FROM published_events
WHERE regexp_matches(event_id, '[^\p{Z}\t-\r\x{85}\x{1C}-\x{1F}]') AND event_timestamp IS NOT NULL
    AND isfinite(impressions) AND isfinite(cost) AND clicks BETWEEN 0 AND impressions AND cost >= 0
QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
