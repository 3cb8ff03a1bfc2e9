-- uses: scored_hits
SELECT DISTINCT term, description, match_strategy,
    len([t FOR t IN term_tokens IF NOT contains(description_norm, t)]) = 0 AS passes
FROM scored_hits
