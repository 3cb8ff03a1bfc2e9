-- uses: audit_sample
SELECT search_term, idx,
    CASE reason WHEN 'phrase found' THEN 'PASS' WHEN 'phrase absent' THEN 'FAIL' ELSE 'UNCLEAR' END
        AS label,
    reason, description, categories
FROM (
    SELECT *,
        CASE
            WHEN NOT regexp_matches(search_term, '[a-z]') THEN 'LLM error: ValueError'
            WHEN length(description) > 60 THEN 'Missing idx in model output'
            WHEN contains(lower(description), search_term) THEN 'phrase found'
            ELSE 'phrase absent'
        END AS reason
    FROM audit_sample
)
