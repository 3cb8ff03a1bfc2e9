-- uses: curated
SELECT grouping(week_start, bucket_key, city)::INT AS rolled_up, week_start, bucket_key, city,
    count(*) AS curated_rows, count(*) FILTER (price > 0) AS priced_rows,
    count(DISTINCT product_id) AS products, avg(price) FILTER (price > 0) AS mean_price
FROM (
    SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start
    FROM curated LEFT JOIN store_locations USING (location_id)
)
GROUP BY CUBE (week_start, bucket_key, city)
HAVING count(*) > 0
