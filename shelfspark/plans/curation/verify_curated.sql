-- uses: curated, curated_versions
WITH expected AS (
    SELECT * FROM curated_versions WHERE proposed
), fresh AS (
    SELECT * FROM expected WHERE snapshot_date >= (SELECT max(snapshot_date) - 14 FROM search_hits)
), rebuilt AS (
    SELECT *, count(*) OVER same_key AS stored_rows
    FROM (
        FROM fresh
        UNION ALL
        FROM curated ANTI JOIN fresh USING (snapshot_date, location_id, search_term, product_id)
    )
    WINDOW same_key AS (PARTITION BY snapshot_date, location_id, search_term, product_id)
    QUALIFY row_number() OVER same_key = 1
), compared AS (
    SELECT coalesce(s.snapshot_date, e.snapshot_date) AS snapshot_date,
        coalesce(s.location_id, e.location_id) AS location_id,
        coalesce(s.search_term, e.search_term) AS search_term,
        coalesce(s.product_id, e.product_id) AS product_id,
        CASE
            WHEN s.kept IS NULL THEN 'missing'
            WHEN e.kept IS NULL THEN 'obsolete'
            WHEN s.stored_rows > 1 THEN 'repeated'
            ELSE 'outdated'
        END AS problem,
        coalesce(s.stored_rows, 0) AS stored_rows,
        [
            if(s.brand IS DISTINCT FROM e.brand, 'brand', NULL),
            if(s.bucket_key IS DISTINCT FROM e.bucket_key, 'bucket_key', NULL),
            if(s.expected_category IS DISTINCT FROM e.expected_category,
                'canonical_category', NULL),
            if(s.categories IS DISTINCT FROM e.categories, 'categories', NULL),
            if(s.categories_norm IS DISTINCT FROM e.categories_norm, 'categories_norm', NULL),
            if(s.country_of_origin IS DISTINCT FROM e.country_of_origin,
                'country_of_origin', NULL),
            if(s.description IS DISTINCT FROM e.description, 'description', NULL),
            if(s.description_norm IS DISTINCT FROM e.description_norm,
                'description_norm', NULL),
            if(s.gross_weight IS DISTINCT FROM e.gross_weight, 'gross_weight', NULL),
            if(s.ingestion_ts IS DISTINCT FROM e.ingestion_ts, 'ingestion_ts', NULL),
            if(s.ingredient_statement IS DISTINCT FROM e.ingredient_statement,
                'ingredient_statement', NULL),
            if(s.kept IS DISTINCT FROM e.kept, 'kept', NULL),
            if(s.matched_all_tokens IS DISTINCT FROM e.matched_all_tokens,
                'matched_all_tokens', NULL),
            if(s.matched_category IS DISTINCT FROM e.matched_category,
                'matched_category', NULL),
            if(s.net_weight IS DISTINCT FROM e.net_weight, 'net_weight', NULL),
            if(s.price IS DISTINCT FROM e.price, 'price', NULL),
            if(s.raw IS DISTINCT FROM e.raw, 'raw', NULL),
            if(s.receipt_description IS DISTINCT FROM e.receipt_description,
                'receipt_description', NULL),
            if(s.size IS DISTINCT FROM e.size, 'size', NULL),
            if(s.snap_eligible IS DISTINCT FROM e.snap_eligible, 'snap_eligible', NULL),
            if(s.sold_by IS DISTINCT FROM e.sold_by, 'sold_by', NULL),
            if(s.temperature IS DISTINCT FROM e.temperature, 'temperature', NULL),
            if(s.term_tokens IS DISTINCT FROM e.term_tokens, 'term_tokens', NULL),
            if(s.upc IS DISTINCT FROM e.upc, 'upc', NULL)
        ] AS names
    FROM rebuilt s FULL JOIN expected e
        ON s.snapshot_date = e.snapshot_date AND s.location_id = e.location_id
        AND s.search_term = e.search_term AND s.product_id IS NOT DISTINCT FROM e.product_id
)
SELECT * EXCLUDE (names),
    [name FOR name IN names IF name IS NOT NULL AND problem = 'outdated'] AS changed_columns
FROM compared
WHERE problem <> 'outdated' OR list_count(names) > 0
