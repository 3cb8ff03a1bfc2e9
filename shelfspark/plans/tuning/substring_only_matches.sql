-- uses: curated
SELECT term, token, [word FOR word IN words IF contains(word, token)][1] AS host_word,
    count(*) AS curated_rows, count(DISTINCT product_id) AS products, min(description) AS example
FROM (
    SELECT term, product_id, description, string_split(description_norm, ' ') AS words,
        unnest(list_distinct(term_tokens)) AS token
    FROM curated
    WHERE match_strategy = 'all_tokens'
)
WHERE NOT list_contains(words, token)
GROUP BY 1, 2, 3
