-- uses: termed_hits, build_term_map
WITH tried AS (
    SELECT *,
        coalesce(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g'), '') AS plain_text,
        if(
            len(strip_tokens) = 0,
            plain_text,
            regexp_replace(
                plain_text, '(^| )(' || array_to_string(strip_tokens, '|') || ')( |$)', ' ', 'g'
            )
        ) AS description_norm,
        CASE match_strategy
            WHEN 'all_tokens' THEN regexp_extract_all(search_term_norm, '[a-z0-9]+')
            WHEN 'any_of' THEN any_of_tokens
            WHEN 'require_any_of' THEN require_any_of_tokens
            WHEN 'require_all_of' THEN require_all_of_tokens
        END AS phrases
    FROM (SELECT DISTINCT description, categories FROM search_hits)
    JOIN build_term_map ON contains(
        coalesce(regexp_replace(lower(categories), '[^a-z0-9]+', ' ', 'g'), ''),
        regexp_replace(lower(expected_category), '[^a-z0-9]+', ' ', 'g')
    )
), fitting AS (
    SELECT description, categories, search_term_norm AS term,
        len([p FOR p IN phrases IF contains(description_norm, p)]) AS found
    FROM tried
    WHERE len([p FOR p IN none_of_tokens IF contains(description_norm, p)]) = 0
        AND CASE match_strategy
            WHEN 'all_tokens' THEN found = len(phrases)
            WHEN 'require_all_of' THEN found = len(phrases) AND found > 0
            WHEN 'none_of' THEN true
            ELSE found > 0
        END
), seen AS (
    SELECT h.location_id, f.term, h.product_id, count(DISTINCT snapshot_date) AS days_seen,
        max(snapshot_date) AS last_seen,
        first(h.description ORDER BY snapshot_date DESC, h.description NULLS LAST) AS description
    FROM search_hits h
    JOIN fitting f
        ON f.description IS NOT DISTINCT FROM h.description
        AND f.categories IS NOT DISTINCT FROM h.categories
    WHERE h.product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    EXISTS (FROM termed_hits t WHERE t.location_id = seen.location_id AND t.term = seen.term)
        AS term_collected
FROM seen ANTI JOIN termed_hits USING (location_id, term, product_id)
