-- uses: read_responses
SELECT response_id, hit_pos, run_id, feed, status, fetched_at, snapshot_date, search_term,
    location_id,
    raw ->> 'productId' AS product_id,
    raw ->> 'upc' AS upc,
    raw ->> 'brand' AS brand,
    (raw -> 'categories')::VARCHAR[] AS labels,
    coalesce(array_to_string(labels, ','), '') AS categories,
    raw ->> 'countryOrigin' AS country_of_origin,
    raw ->> 'description' AS description,
    raw ->> 'receiptDescription' AS receipt_description,
    (raw ->> 'snapEligible')::BOOLEAN AS snap_eligible,
    (raw ->> '$.items[0].price.regular')::DOUBLE AS price,
    raw ->> '$.items[0].size' AS size,
    raw ->> '$.items[0].soldBy' AS sold_by,
    raw ->> '$.itemInformation.grossWeight' AS gross_weight,
    raw ->> '$.itemInformation.netWeight' AS net_weight,
    raw ->> '$.temperature.indicator' AS temperature,
    raw ->> '$.nutritionInformation[0].ingredientStatement' AS ingredient_statement,
    raw::VARCHAR AS raw,
    run_ts AS ingestion_ts
FROM (
    SELECT *, unnest(products) AS raw, (generate_subscripts(products, 1) - 1)::INT AS hit_pos
    FROM read_responses
)
