-- uses: response_hits, extract_price
SELECT h.response_id, d.detail_id, h.search_term, h.location_id, h.product_id, p.price
FROM response_hits h
LEFT JOIN (FROM detail_responses WHERE status = 200) d
    ON d.run_id = h.run_id AND d.location_id = h.location_id AND d.product_id = h.product_id
    AND epoch_us(d.fetched_at) - epoch_us(h.fetched_at) BETWEEN 0 AND 600000000
LEFT JOIN extract_price p ON p.detail_id = d.detail_id
WHERE h.feed = 'basket' AND h.status = 200 AND h.hit_pos = 0
