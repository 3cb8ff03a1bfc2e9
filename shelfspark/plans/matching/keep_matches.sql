-- uses: scored_hits
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description, price
FROM scored_hits
WHERE kept
