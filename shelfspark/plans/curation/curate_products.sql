-- uses: curated
SELECT snapshot_date, search_term, location_id, ingestion_ts, product_id, upc, brand, categories,
    country_of_origin, description, receipt_description, snap_eligible, price, size, sold_by,
    gross_weight, net_weight, temperature, ingredient_statement, term_tokens, description_norm,
    categories_norm, matched_all_tokens, matched_category, kept, raw,
    expected_category AS canonical_category, bucket_key
FROM curated
