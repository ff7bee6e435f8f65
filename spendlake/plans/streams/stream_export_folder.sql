-- uses: export_input, checking
SELECT export_id, if(accepted, 'ingested', 'refused') AS status, count(arrival_id) AS records_read,
    count(*) FILTER (NOT is_valid) AS records_invalid,
    count(*) FILTER (is_valid) - count(DISTINCT event_id) FILTER (is_valid) AS duplicates_removed,
    count(*) FILTER (arrival_id IN (SELECT arrival_id FROM first_copies)) AS records_inserted
FROM headers LEFT JOIN checked USING (export_id) GROUP BY export_id, accepted
