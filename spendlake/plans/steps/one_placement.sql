-- uses: stored_only, placements
SELECT * FROM placements WHERE source = 'search' AND entity_id = 'cmp-evergreen'
