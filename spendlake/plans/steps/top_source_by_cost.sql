-- uses: stored_only, overview
SELECT top_source_by_cost FROM overview
