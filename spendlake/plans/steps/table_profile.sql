-- uses: raw_input, checking, history, merging, reporting
SELECT * FROM table_totals
