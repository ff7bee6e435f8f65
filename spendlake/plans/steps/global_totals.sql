-- uses: stored_only, overview
SELECT total_impressions, total_clicks, total_cost FROM overview
