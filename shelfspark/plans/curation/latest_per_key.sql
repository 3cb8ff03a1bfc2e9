SELECT *, count(*) OVER hit_key AS versions
FROM search_hits
WINDOW hit_key AS (PARTITION BY snapshot_date, location_id, search_term, product_id)
QUALIFY row_number() OVER (hit_key ORDER BY ingestion_ts DESC, raw) = 1
