-- uses: scored_texts, parse_listing_prices
SELECT (r.run_ts AT TIME ZONE 'UTC')::DATE AS snapshot_date, r.retailer, r.run_zipcode AS zipcode,
    s.term, r.payload ->> 'url' AS product_url, r.record_id, s.description AS product_name,
    p.amount, s.bucket_key
FROM scraper_records r
JOIN parse_listing_prices p USING (record_id)
JOIN scored_texts s
    ON s.search_term = (r.payload ->> 'query')
    AND s.description IS NOT DISTINCT FROM (r.payload ->> 'name')
WHERE s.categories IS NULL AND NOT s.proposed AND s.matched_all_tokens AND s.passed_none_of
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, r.retailer, zipcode, s.term, product_url
    ORDER BY r.run_ts DESC, r.record_id DESC
) = 1
