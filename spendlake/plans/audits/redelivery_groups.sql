-- uses: raw_input, checking, file_links
WITH RECURSIVE reachable AS (
    SELECT DISTINCT file_id, file_id AS reached FROM raw_events
    UNION
    SELECT reachable.file_id, step.other_file_id
    FROM reachable JOIN (
        SELECT file_id, other_file_id FROM links UNION ALL SELECT other_file_id, file_id FROM links
    ) step ON step.file_id = reachable.reached
),
grouped AS (
    SELECT file_id, min(reached) AS group_file_id, count(*) AS group_files FROM reachable GROUP BY file_id
)
SELECT grouped.*, group_events FROM grouped JOIN (
    SELECT group_file_id, count(DISTINCT event_id) AS group_events FROM grouped LEFT JOIN members USING (file_id)
    GROUP BY ALL
) USING (group_file_id)
