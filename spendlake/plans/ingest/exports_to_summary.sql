-- uses: export_input, checking, first_load, overview
SELECT * FROM overview
