SELECT source,
    isodow(timezone('UTC', event_timestamp))::INT AS weekday,
    hour(timezone('UTC', event_timestamp))::INT AS hour_of_day,
    count(*) AS events, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS ctr,
    coalesce(sum(cost) / nullif(sum(clicks), 0), 0) AS cpc,
    coalesce(ctr * sum(sum(impressions)) OVER channel / nullif(sum(sum(clicks)) OVER channel, 0), 0) AS ctr_index
FROM stored_events GROUP BY source, weekday, hour_of_day WINDOW channel AS (PARTITION BY source)
