-- uses: stored_only, placements
SELECT * FROM placements ORDER BY total_cost DESC, entity_id NULLS LAST, source NULLS LAST
