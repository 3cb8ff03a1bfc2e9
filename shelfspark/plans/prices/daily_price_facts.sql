-- uses: curated
SELECT snapshot_date, location_id, product_id,
    first(price ORDER BY ingestion_ts DESC, price) FILTER (price > 0) AS price,
    list_sort(list(DISTINCT term)) AS terms, list_sort(list(DISTINCT bucket_key)) AS bucket_keys,
    max(ingestion_ts) AS last_seen_at
FROM curated
WHERE product_id IS NOT NULL
GROUP BY ALL
