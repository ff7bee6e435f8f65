-- uses: raw_input, checking
SELECT rejection_reason, count(*) AS rejected_rows FROM checked WHERE NOT is_valid GROUP BY rejection_reason
