-- uses: raw_input, checking
WITH ids AS (
    SELECT event_id, translate(trim(event_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lowered
    FROM (SELECT event_id FROM stored_events UNION SELECT event_id FROM valid)
)
SELECT event_id,
    if(regexp_full_match(lowered, '[0-9]+'), coalesce(nullif(ltrim(lowered, '0'), ''), '0'), lowered) AS folded_id,
    count(*) OVER (PARTITION BY folded_id) AS spellings,
    event_id IN (SELECT event_id FROM stored_events) AS is_stored
FROM ids QUALIFY spellings > 1
