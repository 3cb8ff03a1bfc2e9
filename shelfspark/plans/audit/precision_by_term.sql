-- uses: logged_verdicts
SELECT search_term, passed, failed, unclear, p AS pass_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS lower_bound,
    if(p = 1, 1, (p + z * z / (2 * n) + margin) / (1 + z * z / n)) AS upper_bound
FROM (
    SELECT search_term, count(*) FILTER (label = 'PASS') AS passed,
        count(*) FILTER (label = 'FAIL') AS failed, count(*) FILTER (label = 'UNCLEAR') AS unclear,
        nullif(passed + failed, 0) AS n, passed / n AS p, 1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM logged_verdicts
    GROUP BY search_term
)
