-- uses: termed_hits
SELECT term, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS hits,
    count(DISTINCT product_id) AS products
FROM termed_hits
WHERE product_id IS NOT NULL AND term <> ''
GROUP BY GROUPING SETS ((term, week_start), (term))
