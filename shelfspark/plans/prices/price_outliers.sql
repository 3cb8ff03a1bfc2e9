-- uses: daily_prices
SELECT snapshot_date, location_id, product_id, price, median_price, observations,
    price / median_price AS price_ratio, if(price > median_price, 'high', 'low') AS direction
FROM daily_prices
JOIN (
    SELECT product_id, count(*) AS observations, list(price ORDER BY price) AS prices,
        (prices[(observations + 1) // 2] + prices[observations // 2 + 1]) / 2 AS median_price
    FROM daily_prices
    GROUP BY product_id
) USING (product_id)
WHERE observations >= 5 AND (price > 4 * median_price OR price < median_price / 4)
