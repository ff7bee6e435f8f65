SELECT coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(source) = 0 THEN 'source' END,
        CASE WHEN grouping(country) = 0 THEN 'country' END,
        CASE WHEN grouping(event_type) = 0 THEN 'event_type' END), ''), 'total') AS grouped_by,
    source, country, event_type, count(*) AS events, count(DISTINCT entity_id) AS entities,
    sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc
FROM stored_events GROUP BY CUBE (source, country, event_type) HAVING count(*) > 0
