-- uses: curated
WITH prices AS (
    SELECT bucket_key, snapshot_date, location_id, product_id,
        first(price ORDER BY ingestion_ts DESC, price) AS price,
        dense_rank() OVER (PARTITION BY bucket_key ORDER BY snapshot_date) AS day_no
    FROM curated c
    WHERE c.price > 0 AND product_id IS NOT NULL
    GROUP BY bucket_key, snapshot_date, location_id, product_id
), links AS (
    SELECT n.bucket_key, n.snapshot_date, count(p.price) AS pairs,
        coalesce(geomean(n.price / p.price), 1) AS link
    FROM prices n
    LEFT JOIN prices p
        ON p.bucket_key = n.bucket_key AND p.location_id = n.location_id
        AND p.product_id = n.product_id AND p.day_no = n.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY bucket_key ORDER BY snapshot_date) AS price_index
FROM links
