-- uses: daily_prices
SELECT location_id, product_id, snapshot_date AS price_date, price,
    lag(snapshot_date) OVER series AS previous_date, lag(price) OVER series AS previous_price
FROM daily_prices
WINDOW series AS (PARTITION BY location_id, product_id ORDER BY snapshot_date)
QUALIFY lead(snapshot_date) OVER series IS NULL
