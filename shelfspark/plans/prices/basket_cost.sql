-- uses: basket_snapshot
WITH item_prices AS (
    SELECT location_id, (snapshot_ts AT TIME ZONE 'UTC')::DATE AS snapshot_date,
        canonical_product_id, last(price ORDER BY snapshot_ts, run_id) AS price
    FROM basket_snapshot b
    WHERE b.price > 0
    GROUP BY ALL
), bases AS (
    SELECT location_id, min(snapshot_date) AS base_date FROM item_prices GROUP BY ALL
)
SELECT n.location_id, n.snapshot_date, count(*) AS priced_items, sum(n.price) AS total_cost,
    count(*) = (SELECT count(*) FROM tracked_products WHERE feed = 'basket') AS complete,
    base_date,
    100 * sum(n.price) FILTER (b.price IS NOT NULL) / sum(b.price) AS cost_index
FROM item_prices n
JOIN bases USING (location_id)
LEFT JOIN item_prices b
    ON b.location_id = n.location_id AND b.canonical_product_id = n.canonical_product_id
    AND b.snapshot_date = base_date
GROUP BY n.location_id, n.snapshot_date, base_date
