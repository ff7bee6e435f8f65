-- uses: stored_only, placements
SELECT * FROM placements WHERE source = 'search' ORDER BY total_cost DESC, entity_id NULLS LAST LIMIT 10
