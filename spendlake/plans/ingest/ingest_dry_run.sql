-- uses: raw_input, checking, outcomes
SELECT arrival_id, outcome, first_arrival_id FROM outcomes
