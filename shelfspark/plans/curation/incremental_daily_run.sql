-- uses: curated, scored_texts, ingest_search_hits
WITH candidates AS (
    SELECT true AS is_fresh, h.*, s.description_norm, s.bucket_key
    FROM (FROM search_hits UNION ALL BY NAME FROM ingest_search_hits) h
    JOIN scored_texts s
        ON s.search_term = h.search_term
        AND s.description IS NOT DISTINCT FROM h.description
        AND s.categories IS NOT DISTINCT FROM h.categories
    WHERE s.kept AND s.proposed
    UNION ALL BY NAME
    SELECT false AS is_fresh, * FROM curated
)
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description,
    description_norm, price, bucket_key,
    snapshot_date IN (SELECT snapshot_date FROM ingest_search_hits) AS date_was_due
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, location_id, search_term, product_id
    ORDER BY is_fresh DESC, ingestion_ts DESC, raw
) = 1
