WITH states AS (
    SELECT *, to_json([upc, brand, description, categories, size])::VARCHAR AS state
    FROM search_hits
    WHERE product_id IS NOT NULL AND description <> ''
    QUALIFY row_number() OVER (
        PARTITION BY product_id, snapshot_date
        ORDER BY ingestion_ts DESC, raw, location_id, search_term NULLS FIRST
    ) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY snapshot_date)
)
SELECT product_id, (row_number() OVER versions)::INT AS version_no, snapshot_date AS valid_from,
    lead(snapshot_date) OVER versions AS valid_to, upc, brand, description, categories, size
FROM starts
WINDOW versions AS (PARTITION BY product_id ORDER BY snapshot_date)
