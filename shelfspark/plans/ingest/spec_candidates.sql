-- uses: response_hits
SELECT response_id, hit_pos, run_id, snapshot_date, search_term, location_id, brand,
    labels AS categories, country_of_origin, description, snap_eligible, receipt_description,
    price, size, sold_by, gross_weight, net_weight,
    CASE
        WHEN temperature ILIKE '%frozen%' THEN 'FROZEN'
        WHEN temperature ILIKE '%refriger%' THEN 'REFRIGERATED'
        WHEN temperature ILIKE '%ambient%' THEN 'AMBIENT'
    END AS temperature,
    ingredient_statement, product_id AS raw_product_id
FROM response_hits
WHERE feed = 'spec' AND hit_pos < 10
