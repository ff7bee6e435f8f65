-- uses: raw_input, checking, copies
WITH starts AS (
    SELECT * FROM copies
    WINDOW line_up AS (PARTITION BY event_id ORDER BY arrival_id NULLS FIRST)
    QUALIFY (entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp) IS DISTINCT FROM
        lag((entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp)) OVER line_up
)
SELECT * EXCLUDE (arrival_id), (row_number() OVER versions)::INT AS version_no,
    arrival_id AS from_arrival_id, lead(arrival_id) OVER versions AS to_arrival_id
FROM starts WINDOW versions AS (PARTITION BY event_id ORDER BY arrival_id NULLS FIRST)
