-- uses: curated, scored_texts
SELECT c.snapshot_date, c.location_id, c.search_term, c.product_id, c.description,
    if(s.matched_all_tokens, 'vetoed', 'no_text_match') AS reason
FROM curated c
JOIN scored_texts s
    ON s.search_term = c.search_term
    AND s.description IS NOT DISTINCT FROM c.description
    AND s.categories IS NOT DISTINCT FROM c.categories
WHERE s.proposed AND NOT s.kept
