-- uses: raw_input, checking, history, merging, reporting
SELECT * FROM counters POSITIONAL JOIN table_totals
