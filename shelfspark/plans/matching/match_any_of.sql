-- uses: scored_hits
SELECT DISTINCT term, description, match_strategy,
    match_strategy IN ('any_of', 'require_any_of') AND matched_all_tokens AS passes
FROM scored_hits
