-- uses: logged_verdicts
SELECT search_term, description, categories, count(*) FILTER (label = 'PASS') AS passed,
    count(*) FILTER (label = 'FAIL') AS failed, count(*) FILTER (label <> next_label) AS flips,
    any_value(label) FILTER (next_label IS NULL) AS latest_label
FROM (
    SELECT *,
        lead(label) OVER (
            PARTITION BY search_term, description, categories ORDER BY called_at, call_id, idx
        ) AS next_label
    FROM logged_verdicts
    WHERE label <> 'UNCLEAR'
)
GROUP BY search_term, description, categories
HAVING passed > 0 AND failed > 0
