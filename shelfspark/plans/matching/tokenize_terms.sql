SELECT search_term, count(*) AS hits,
    coalesce(regexp_extract_all(lower(search_term), '[a-z0-9]+'), []) AS term_tokens
FROM search_hits
GROUP BY search_term
