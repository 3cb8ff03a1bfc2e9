-- uses: response_hits, extract_price
WITH searches AS (
    SELECT response_id FROM search_responses
    WHERE feed = 'basket' AND status = 200
    QUALIFY row_number() OVER (
        PARTITION BY run_id, search_term ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), details AS (
    SELECT d.*, p.price
    FROM detail_responses d JOIN extract_price p USING (detail_id)
    WHERE d.status = 200
    QUALIFY row_number() OVER (
        PARTITION BY d.run_id, d.location_id, d.product_id
        ORDER BY d.fetched_at DESC, d.detail_id DESC
    ) = 1
)
SELECT h.run_id, h.ingestion_ts AS snapshot_ts, t.canonical_product_id, h.search_term,
    h.product_id, h.location_id, d.price, h.brand, h.description, h.raw AS raw_search,
    CASE WHEN json_valid(d.body) THEN d.body END AS raw_details
FROM response_hits h
JOIN searches USING (response_id)
JOIN tracked_products t USING (feed, search_term)
LEFT JOIN details d USING (run_id, location_id, product_id)
WHERE h.hit_pos = 0
