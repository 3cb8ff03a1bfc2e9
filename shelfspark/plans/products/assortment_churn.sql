-- uses: curated
WITH assortments AS (
    SELECT location_id, term, snapshot_date, list(DISTINCT product_id) AS ids
    FROM curated
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, term, snapshot_date, lag(snapshot_date) OVER series AS previous_date,
    len(ids) AS products,
    len(ids) - len(list_intersect(ids, lag(ids) OVER series)) AS added,
    len(lag(ids) OVER series) - len(list_intersect(ids, lag(ids) OVER series)) AS dropped
FROM assortments
WINDOW series AS (PARTITION BY location_id, term ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL
