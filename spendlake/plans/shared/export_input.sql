split_lines AS (
    SELECT export_id, line_no, line_text, is_header,
        list_transform(
            regexp_extract_all(
                if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY export_id) AS is_header FROM export_lines)
),
headers AS (
    SELECT export_id, fields AS names,
        ['event_id', 'entity_id', 'source', 'event_type', 'country',
         'impressions', 'clicks', 'cost', 'event_timestamp'] AS required,
        list_has_all(names, required) AS accepted
    FROM split_lines WHERE is_header
),
unchecked AS (
    SELECT row_number() OVER (ORDER BY export_id, line_no) AS arrival_id, export_id, line_no,
        fields[list_position(names, 'event_id')] AS event_id,
        fields[list_position(names, 'entity_id')] AS entity_id,
        fields[list_position(names, 'source')] AS source,
        fields[list_position(names, 'event_type')] AS event_type,
        fields[list_position(names, 'country')] AS country,
        fields[list_position(names, 'impressions')] AS impressions,
        fields[list_position(names, 'clicks')] AS clicks,
        fields[list_position(names, 'cost')] AS cost,
        fields[list_position(names, 'event_timestamp')] AS event_timestamp,
        fields[list_position(names, 'note')] AS note,
        CASE sign(len(fields) - len(names)) WHEN -1 THEN 'short' WHEN 0 THEN 'complete' ELSE 'long' END AS shape,
        shape = 'long' AS malformed
    FROM split_lines JOIN headers USING (export_id)
    WHERE accepted AND NOT is_header AND line_text <> ''
)
