SELECT detail_id, product_id, location_id, coalesce(regular, promo) AS price,
    CASE WHEN regular IS NOT NULL THEN 'regular' WHEN promo IS NOT NULL THEN 'promo' ELSE 'none' END
        AS price_source
FROM (
    SELECT *,
        CASE WHEN status = 200 AND json_valid(body) THEN body END AS document,
        nullif(try_cast(document ->> '$.data.items[0].price.regular' AS DOUBLE), 0) AS regular,
        try_cast(document ->> '$.data.items[0].price.promo' AS DOUBLE) AS promo
    FROM detail_responses
)
