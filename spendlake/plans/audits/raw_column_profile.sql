-- uses: raw_input, checking
WITH counted AS (
    SELECT batch_no, field_name, text, count(*) AS n
    FROM present UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp))
    GROUP BY ALL
)
SELECT batch_no, field_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_rows,
    count(text) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_rows
FROM counted GROUP BY batch_no, field_name
