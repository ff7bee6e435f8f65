SELECT count(DISTINCT entity_id) AS total_entities, count(DISTINCT source) AS total_sources FROM stored_events
