-- uses: curated, curated_versions
WITH fresh AS (
    SELECT * FROM curated_versions
    WHERE proposed AND snapshot_date >= (SELECT max(snapshot_date) - 14 FROM search_hits)
)
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description,
    description_norm, price, bucket_key
FROM (
    FROM fresh
    UNION ALL
    FROM curated ANTI JOIN fresh USING (snapshot_date, location_id, search_term, product_id)
)
