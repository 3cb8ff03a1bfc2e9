-- uses: term_tiers, distinct_terms, curated_terms
SELECT term, status, row_number() OVER (PARTITION BY status ORDER BY term) AS list_pos,
    count(*) OVER (PARTITION BY status) AS list_size
FROM (
    SELECT term,
        CASE
            WHEN term NOT IN (FROM distinct_terms) THEN 'never_collected'
            WHEN term NOT IN (FROM curated_terms) THEN 'lost'
            ELSE 'curated'
        END AS status
    FROM term_tiers
)
