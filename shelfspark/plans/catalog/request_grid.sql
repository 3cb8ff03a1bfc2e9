-- uses: catalog_entries
SELECT feed, location_id, search_term, hit_limit
FROM store_locations, (
    SELECT 'broad' AS feed, search_term, 25 AS hit_limit FROM catalog_entries
    UNION
    SELECT feed, search_term, 10 FROM tracked_products WHERE feed = 'spec'
)
