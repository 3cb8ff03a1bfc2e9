-- uses: termed_hits, build_term_map
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description, term,
    bucket_key, expected_category, match_strategy
FROM termed_hits JOIN build_term_map ON term = search_term_norm
