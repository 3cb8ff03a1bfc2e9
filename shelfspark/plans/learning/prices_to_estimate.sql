-- uses: daily_prices
WITH recent AS (
    SELECT DISTINCT snapshot_date, location_id, product_id
    FROM search_hits
    WHERE product_id IS NOT NULL
        AND snapshot_date >= (SELECT max(snapshot_date) - 6 FROM search_hits)
), earlier AS (
    FROM daily_prices ANTI JOIN recent USING (snapshot_date)
)
SELECT snapshot_date, location_id, product_id,
    CASE
        WHEN EXISTS (
            FROM earlier e WHERE e.product_id = r.product_id AND e.location_id = r.location_id
        ) THEN 'store'
        WHEN r.product_id IN (SELECT product_id FROM earlier) THEN 'product'
        ELSE 'none'
    END AS history,
    price AS actual_price
FROM recent r LEFT JOIN daily_prices USING (snapshot_date, location_id, product_id)
