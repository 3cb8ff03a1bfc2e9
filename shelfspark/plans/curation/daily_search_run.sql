-- uses: curated, scored_texts, ingest_search_hits
WITH fresh AS (
    SELECT h.snapshot_date, h.location_id, h.search_term, h.product_id, h.ingestion_ts,
        h.description, h.price, s.bucket_key
    FROM (FROM search_hits UNION ALL BY NAME FROM ingest_search_hits) h
    JOIN scored_texts s
        ON s.search_term = h.search_term
        AND s.description IS NOT DISTINCT FROM h.description
        AND s.categories IS NOT DISTINCT FROM h.categories
    WHERE s.kept AND NOT s.proposed
    QUALIFY row_number() OVER (
        PARTITION BY h.snapshot_date, h.location_id, h.search_term, h.product_id
        ORDER BY h.ingestion_ts DESC, h.raw
    ) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description, price,
    bucket_key
FROM curated ANTI JOIN fresh USING (snapshot_date, location_id, search_term, product_id)
