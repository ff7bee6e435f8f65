-- uses: stored_only, overview
SELECT * FROM overview
