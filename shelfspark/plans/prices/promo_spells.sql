WITH observed AS (
    SELECT *, (raw ->> '$.items[0].price.promo')::DOUBLE AS promo
    FROM search_hits
    WHERE product_id IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, location_id, product_id ORDER BY ingestion_ts DESC, raw
    ) = 1
), promoted AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, product_id ORDER BY snapshot_date) AS n
    FROM observed
    QUALIFY promo > 0 AND promo < price
), spells AS (
    SELECT *, n - row_number() OVER (PARTITION BY location_id, product_id ORDER BY n) AS spell
    FROM promoted
)
SELECT location_id, product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
    count(*) AS observed_days, min(promo) AS lowest_promo, max(1 - promo / price) AS deepest_cut
FROM spells
GROUP BY location_id, product_id, spell
