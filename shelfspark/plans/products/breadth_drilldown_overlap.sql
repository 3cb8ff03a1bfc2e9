-- uses: curated, term_tiers
WITH found AS (
    SELECT DISTINCT term, product_id FROM curated WHERE product_id IS NOT NULL
), general AS (
    SELECT DISTINCT bucket_key, product_id, true AS shared
    FROM term_tiers JOIN found USING (term)
    WHERE tier = 'breadth'
)
SELECT term, bucket_key, count(product_id) AS products, count(shared) AS shared_products,
    products - shared_products AS own_products, own_products / nullif(products, 0) AS own_share
FROM term_tiers
LEFT JOIN found USING (term)
LEFT JOIN general USING (bucket_key, product_id)
WHERE tier = 'drilldown'
GROUP BY term, bucket_key
