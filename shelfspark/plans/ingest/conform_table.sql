SELECT ingestion_ts, 'search' AS source, search_term,
    raw ->> 'productId' AS product_id,
    raw ->> 'upc' AS upc,
    raw ->> 'brand' AS brand,
    raw ->> 'description' AS description,
    (raw -> 'categories')::VARCHAR[] AS categories,
    raw ->> '$.items[0].size' AS size,
    raw ->> '$.temperature.indicator' AS temperature,
    NULL::VARCHAR AS organic_claim,
    NULL::BOOLEAN AS non_gmo,
    (raw ->> 'snapEligible')::BOOLEAN AS snap_eligible,
    raw,
    CASE WHEN (raw ->> 'productId') IS NULL THEN 'null_product_id' END AS problem
FROM search_hits
