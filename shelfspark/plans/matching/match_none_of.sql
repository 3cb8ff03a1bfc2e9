-- uses: scored_hits
SELECT DISTINCT term, description, match_strategy, passed_none_of AS passes FROM scored_hits
