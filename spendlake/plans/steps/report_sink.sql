-- uses: raw_input, checking, first_load, reporting
SELECT * FROM counters POSITIONAL JOIN table_totals
