-- uses: raw_input, checking, outcomes
SELECT source, coalesce(sum(cost), 0) AS reported_cost,
    coalesce(sum(cost) FILTER (outcome = 'rejected'), 0) AS rejected_cost,
    coalesce(sum(cost) FILTER (outcome = 'duplicate'), 0) AS duplicate_cost,
    coalesce(sum(cost) FILTER (outcome = 'already_stored'), 0) AS already_stored_cost,
    coalesce(sum(cost) FILTER (outcome = 'insert'), 0) AS inserted_cost,
    count(*) - count(cost) AS unreadable_rows
FROM outcomes GROUP BY source
