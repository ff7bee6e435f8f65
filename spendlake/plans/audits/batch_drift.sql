-- uses: raw_input, checking
WITH batch_mix AS (
    SELECT batch_no, dimension, text, count(*) AS n, n / sum(n) OVER (PARTITION BY batch_no, dimension) AS share
    FROM valid UNPIVOT INCLUDE NULLS (text FOR dimension IN (entity_id, source, event_type, country))
    GROUP BY batch_no, dimension, text
),
stored_mix AS (
    SELECT dimension, text, count(*) / (SELECT count(*) FROM stored_events) AS stored_share
    FROM stored_events UNPIVOT INCLUDE NULLS (text FOR dimension IN (entity_id, source, event_type, country))
    GROUP BY dimension, text
),
compared AS (
    SELECT batch_no, dimension, text, max(n) AS n,
        abs(coalesce(max(share), 0) - coalesce(max(stored_share), 0)) AS gap,
        text IS NOT NULL AND max(stored_share) IS NULL AS is_new
    FROM (SELECT * FROM batch_mix UNION ALL BY NAME SELECT * FROM stored_mix, (SELECT DISTINCT batch_no FROM valid))
    GROUP BY batch_no, dimension, text
)
SELECT batch_no, dimension, sum(gap) / 2 AS distance, count(*) FILTER (is_new) AS new_values,
    coalesce(sum(n) FILTER (is_new), 0)::BIGINT AS new_value_rows
FROM compared GROUP BY batch_no, dimension
