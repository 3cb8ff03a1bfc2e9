-- uses: catalog_entries
SELECT term, bucket_key, tier
FROM catalog_entries
WHERE term <> ''
QUALIFY row_number() OVER (PARTITION BY term ORDER BY bucket_pos DESC, tier) = 1
