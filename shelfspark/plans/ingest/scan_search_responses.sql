-- uses: response_hits, read_responses
SELECT response_id, hit_pos, feed, search_term, location_id, 'hit' AS outcome, product_id,
    description
FROM response_hits
UNION ALL
SELECT response_id, NULL, feed, search_term, location_id, coalesce(fault, 'empty'), NULL, NULL
FROM read_responses
WHERE len(products) = 0
