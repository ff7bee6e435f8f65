SELECT entity_id, round(sum(cost), 2) AS total_cost FROM stored_events GROUP BY entity_id
