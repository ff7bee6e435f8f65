-- uses: export_input
SELECT export_id, accepted,
    concat_ws(',', list_aggregate(list_sort([name FOR name IN required IF name NOT IN names]), 'string_agg', ','))
        AS missing_columns,
    concat_ws(',', list_aggregate(
        list_sort([name FOR name IN list_distinct(names) IF name <> '' AND name NOT IN required]), 'string_agg', ','))
        AS extra_columns,
    (SELECT count(*) FROM split_lines
     WHERE split_lines.export_id = headers.export_id AND NOT is_header AND line_text <> '') AS data_records
FROM headers
