-- uses: reviewed_cases, scored_texts
SELECT c.term, c.label, s.description_norm, s.kept
FROM reviewed_cases c
JOIN scored_texts s
    ON s.search_term = c.search_term
    AND s.description IS NOT DISTINCT FROM c.description
    AND s.categories IS NOT DISTINCT FROM c.categories
WHERE c.label <> 'UNCLEAR' AND NOT s.proposed
