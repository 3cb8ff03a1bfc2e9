-- uses: scored_hits
SELECT DISTINCT search_term, description, categories, term AS search_term_norm, term_tokens,
    description_norm, categories_norm
FROM scored_hits
