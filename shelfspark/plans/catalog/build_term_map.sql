-- uses: term_map_versions
SELECT term AS search_term_norm, * EXCLUDE (term, proposed)
FROM term_map_versions
WHERE NOT proposed
