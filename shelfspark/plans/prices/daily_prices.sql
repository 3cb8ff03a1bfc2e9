SELECT location_id, product_id, snapshot_date,
    first(price ORDER BY ingestion_ts DESC, price) AS price
FROM search_hits
WHERE product_id IS NOT NULL AND price > 0
GROUP BY ALL
