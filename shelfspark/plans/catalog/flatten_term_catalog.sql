-- uses: catalog_entries
SELECT search_term, row_number() OVER (ORDER BY bucket_pos, tier, list_pos) - 1 AS term_pos,
    bucket_key, tier
FROM (
    SELECT * FROM catalog_entries
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY bucket_pos, tier, list_pos) = 1
)
