-- uses: daily_prices
WITH steps AS (
    SELECT *, lag(snapshot_date) OVER series AS previous_date,
        lag(price) OVER series AS previous_price
    FROM daily_prices
    WINDOW series AS (PARTITION BY location_id, product_id ORDER BY snapshot_date)
)
SELECT s.*, s.price / s.previous_price AS price_ratio,
    (s.snapshot_date - began.snapshot_date)::INT AS days_held
FROM steps s
ASOF JOIN (FROM steps WHERE price IS DISTINCT FROM previous_price) began
    ON s.location_id = began.location_id AND s.product_id = began.product_id
    AND s.snapshot_date > began.snapshot_date
WHERE s.price <> s.previous_price
