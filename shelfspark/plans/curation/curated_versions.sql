-- uses: scored_hit_versions
SELECT * FROM scored_hit_versions
WHERE kept
QUALIFY row_number() OVER (
    PARTITION BY proposed, snapshot_date, location_id, search_term, product_id
    ORDER BY ingestion_ts DESC, raw
) = 1
