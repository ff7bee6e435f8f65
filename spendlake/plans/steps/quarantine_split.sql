-- uses: raw_input, checking
SELECT file_id, count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS rejected_rows
FROM checked GROUP BY file_id
