-- uses: raw_input, checking
SELECT * EXCLUDE (malformed, rejection_reason, is_valid) FROM valid
