-- uses: scored_hits, build_term_map
SELECT term, phrase, count(vetoes) AS blocked_hits, count(DISTINCT product_id) AS blocked_products,
    count(*) FILTER (len(vetoes) = 1) AS sole_blocks
FROM (
    SELECT DISTINCT search_term_norm AS term, unnest(none_of_tokens) AS phrase FROM build_term_map
)
LEFT JOIN (
    SELECT term, product_id, vetoes, unnest(vetoes) AS phrase
    FROM scored_hits
    WHERE matched_category AND (matched_all_tokens OR match_strategy = 'none_of')
) USING (term, phrase)
GROUP BY ALL
