-- uses: export_input
SELECT export_id, unnest([name FOR name IN required IF name NOT IN names]) AS column_name FROM headers
