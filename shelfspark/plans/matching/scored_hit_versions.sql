-- uses: scored_texts
SELECT h.*, s.* EXCLUDE (search_term, description, categories)
FROM search_hits h
JOIN scored_texts s
    ON s.search_term = h.search_term
    AND s.description IS NOT DISTINCT FROM h.description
    AND s.categories IS NOT DISTINCT FROM h.categories
