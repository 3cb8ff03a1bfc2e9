WITH RECURSIVE codes AS (
    SELECT DISTINCT product_id, nullif(upc, '') AS upc FROM search_hits WHERE product_id IS NOT NULL
), reached(product_id, other_id) AS (
    SELECT product_id, product_id FROM codes
    UNION
    SELECT r.product_id, b.product_id
    FROM reached r JOIN codes a ON a.product_id = r.other_id JOIN codes b ON b.upc = a.upc
)
SELECT r.product_id, min(r.other_id) AS group_id, count(DISTINCT r.other_id) AS group_size,
    count(DISTINCT c.upc) AS group_codes
FROM reached r JOIN codes c ON c.product_id = r.other_id
GROUP BY r.product_id
