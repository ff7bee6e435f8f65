-- uses: raw_input, checking
SELECT * EXCLUDE (malformed, rejection_reason, is_valid, event_date, ctr, cpc) FROM first_copies
