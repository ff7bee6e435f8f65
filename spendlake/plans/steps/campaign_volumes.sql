SELECT entity_id,
    round_even(sum(impressions), 0)::BIGINT AS total_impressions, round_even(sum(clicks), 0)::BIGINT AS total_clicks
FROM stored_events GROUP BY entity_id
