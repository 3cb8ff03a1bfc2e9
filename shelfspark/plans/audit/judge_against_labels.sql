-- uses: logged_verdicts, reviewed_cases
SELECT c.term, v.label AS judge_label, c.label AS human_label, count(*) AS verdicts,
    count(DISTINCT c.label_id) AS cases
FROM logged_verdicts v
JOIN reviewed_cases c
    ON c.term = trim(regexp_replace(lower(v.search_term), '[\s\v\x85\pZ]+', ' ', 'g'))
    AND coalesce(c.description, '') = coalesce(v.description, '')
    AND coalesce(c.categories, '') = coalesce(v.categories, '')
GROUP BY ALL
