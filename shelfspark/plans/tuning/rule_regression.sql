-- uses: scored_cases
SELECT term,
    count(*) FILTER (kept AND label = 'PASS') AS true_pos,
    count(*) FILTER (kept AND label = 'FAIL') AS false_pos,
    count(*) FILTER (NOT kept AND label = 'PASS') AS false_neg,
    count(*) FILTER (NOT kept AND label = 'FAIL') AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM scored_cases
GROUP BY term
