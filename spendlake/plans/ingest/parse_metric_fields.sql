-- uses: raw_input, checking
SELECT arrival_id, impressions, clicks, cost, ctr, cpc FROM checked
