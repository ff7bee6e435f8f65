-- uses: raw_input, checking
SELECT arrival_id, rejection_reason FROM checked
