members AS (
    SELECT DISTINCT file_id, event_id FROM valid
),
links AS (
    SELECT one.file_id, other.file_id AS other_file_id, count(*) AS shared_ids
    FROM members one JOIN members other ON one.event_id = other.event_id AND one.file_id < other.file_id
    GROUP BY ALL HAVING count(*) >= 5
)
