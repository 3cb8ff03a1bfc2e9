-- uses: scored_hits
SELECT DISTINCT term, strip_tokens, description, description_norm
FROM scored_hits
WHERE len(strip_tokens) > 0
