-- uses: select_audit_terms
SELECT search_term, idx, idx // 25 AS batch_no, coalesce(description, '') AS description,
    coalesce(categories, '') AS categories
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY search_term ORDER BY description NULLS FIRST, categories NULLS FIRST
        ) - 1 AS idx
    FROM select_audit_terms
)
