-- uses: stored_only, placements
WITH requests AS (
    SELECT DISTINCT request_id, source, entity_id, coalesce(row_limit, 100) AS row_limit FROM lookup_requests
),
answers AS (
    SELECT request_id,
        row_number() OVER (
            PARTITION BY request_id ORDER BY total_cost DESC, placements.entity_id NULLS LAST,
                placements.source NULLS LAST
        )::INT AS spend_rank,
        'ok' AS status, placements.*
    FROM requests JOIN placements
        ON (requests.source IS NULL OR requests.source = placements.source)
        AND (requests.entity_id IS NULL OR requests.entity_id = placements.entity_id)
    WHERE row_limit BETWEEN 1 AND 1000
    QUALIFY spend_rank <= row_limit
)
SELECT * FROM answers
UNION ALL BY NAME
SELECT request_id, 0 AS spend_rank, if(row_limit BETWEEN 1 AND 1000, 'empty', 'refused') AS status
FROM requests ANTI JOIN answers USING (request_id)
