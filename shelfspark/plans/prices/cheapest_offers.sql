-- uses: curated
SELECT snapshot_date, city, term,
    row_number() OVER (
        PARTITION BY snapshot_date, city, term ORDER BY min(price), location_id, product_id
    )::INT AS place,
    location_id, product_id, min(price) AS price
FROM curated c JOIN store_locations USING (location_id)
WHERE c.price > 0 AND product_id IS NOT NULL AND city IS NOT NULL
GROUP BY snapshot_date, city, term, location_id, product_id
QUALIFY place <= 3
