-- uses: daily_price_facts, product_history, product_identity_groups
SELECT f.snapshot_date, f.location_id, f.product_id, f.price, f.bucket_keys, g.group_id,
    v.version_no, v.brand, v.description, v.size, s.zipcode, s.city
FROM daily_price_facts f
JOIN product_identity_groups g ON g.product_id = f.product_id
LEFT JOIN product_history v
    ON v.product_id = f.product_id
    AND v.valid_from <= f.snapshot_date
    AND (v.valid_to IS NULL OR v.valid_to > f.snapshot_date)
LEFT JOIN store_locations s ON s.location_id = f.location_id
