-- uses: scored_hits
WITH rejected AS (
    SELECT term, description_norm, count(*) OVER (PARTITION BY term) AS rejected_hits
    FROM scored_hits
    WHERE matched_category AND NOT matched_all_tokens
)
SELECT term, word, rejected_hits, count(*) AS word_hits
FROM (SELECT *, unnest(list_distinct(string_split(description_norm, ' '))) AS word FROM rejected)
WHERE word <> ''
GROUP BY term, word, rejected_hits
HAVING 20 * count(*) >= rejected_hits
