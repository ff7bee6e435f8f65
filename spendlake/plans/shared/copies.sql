copies AS (
    SELECT NULL::BIGINT AS arrival_id, event_id, entity_id, source, event_type, country, impressions, clicks, cost,
        event_timestamp
    FROM stored_events
    UNION ALL
    SELECT arrival_id, event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp
    FROM valid
)
