-- uses: scored_hits
SELECT term, row_number() OVER (PARTITION BY term ORDER BY hits DESC, categories)::INT AS place,
    expected_category, categories, hits, products
FROM (
    SELECT term, expected_category, coalesce(categories, '') AS categories, count(*) AS hits,
        count(DISTINCT product_id) AS products
    FROM scored_hits
    WHERE matched_all_tokens AND passed_none_of AND NOT matched_category
    GROUP BY 1, 2, 3
)
QUALIFY place <= 5
