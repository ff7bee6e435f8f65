-- uses: raw_input, checking, history, merging, placements
SELECT * FROM placements
