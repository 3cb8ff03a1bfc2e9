-- uses: scored_hits
SELECT DISTINCT term, description, match_strategy,
    coalesce(list_bool_and([contains(description_norm, p) FOR p IN require_all_of_tokens]), false)
        AS passes
FROM scored_hits
