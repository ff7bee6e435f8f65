SELECT source, sum(cost) AS source_cost, count(DISTINCT entity_id) AS entities FROM stored_events GROUP BY source
