WITH products AS (
    SELECT product_id, description,
        regexp_replace(lower(coalesce(categories, '')), '[^a-z0-9]+', ' ', 'g') AS shelf,
        min(snapshot_date) OVER (PARTITION BY product_id)
            >= (SELECT max(snapshot_date) - 6 FROM search_hits) AS is_new
    FROM search_hits
    WHERE product_id IS NOT NULL AND description <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_ts DESC, raw) = 1
)
SELECT product_id, description,
    coalesce(list(bucket_key ORDER BY bucket_key) FILTER (bucket_key IS NOT NULL), [])
        AS known_buckets
FROM products
LEFT JOIN bucket_categories
    ON expected_category <> ''
    AND contains(shelf, regexp_replace(lower(expected_category), '[^a-z0-9]+', ' ', 'g'))
GROUP BY product_id, description, is_new
HAVING is_new OR count(bucket_key) = 0
