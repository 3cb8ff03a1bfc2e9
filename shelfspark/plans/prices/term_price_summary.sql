-- uses: curated
SELECT snapshot_date, city, term, count(*) AS offers, count(DISTINCT location_id) AS stores,
    count(DISTINCT product_id) AS products, min(price) AS min_price, median(price) AS median_price,
    avg(price) AS mean_price, max(price) AS max_price
FROM curated LEFT JOIN store_locations USING (location_id)
WHERE price > 0
GROUP BY ALL
