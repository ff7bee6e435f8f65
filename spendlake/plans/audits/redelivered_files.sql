-- uses: raw_input, checking, file_links
WITH sizes AS (SELECT file_id, count(*) AS ids FROM members GROUP BY file_id)
SELECT links.*, shared_ids / least(one.ids, other.ids) AS containment
FROM links JOIN sizes one ON one.file_id = links.file_id JOIN sizes other ON other.file_id = links.other_file_id
