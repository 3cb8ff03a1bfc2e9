-- uses: daily_prices
WITH carried AS (
    SELECT location_id, product_id, snapshot_date + age::INT AS price_date,
        arg_min(price, age) AS price, min(age)::INT AS age_days
    FROM daily_prices, range(8) ages(age)
    WHERE price_date <= (SELECT max(snapshot_date) FROM search_hits)
    GROUP BY ALL
)
SELECT *,
    avg(price) OVER (
        PARTITION BY location_id, product_id ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS mean_7d
FROM carried
