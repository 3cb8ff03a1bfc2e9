-- uses: curated, logged_verdicts
WITH decisions AS (
    SELECT trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term,
        coalesce(description, '') AS shown_as, coalesce(categories, '') AS shelved_as, *
    FROM (
        SELECT search_term, description, categories, label, 'human' AS decided_by,
            labelled_at AS decided_at, label_id AS decision_id, 0 AS idx
        FROM match_labels
        UNION ALL
        SELECT search_term, description, categories, label, 'judge', called_at, call_id, idx
        FROM logged_verdicts
    )
    WHERE label IN ('PASS', 'FAIL')
), latest AS (
    SELECT term, shown_as, shelved_as, label, decided_by FROM decisions
    QUALIFY row_number() OVER (
        PARTITION BY term, shown_as, shelved_as
        ORDER BY decided_by, decided_at DESC, decision_id DESC, idx DESC
    ) = 1
)
SELECT snapshot_date, location_id, search_term, product_id, description, label, decided_by,
    CASE label WHEN 'FAIL' THEN 'quarantine' ELSE 'published' END AS destination
FROM curated c LEFT JOIN latest l
    ON l.term = c.term
    AND shown_as = coalesce(description, '') AND shelved_as = coalesce(categories, '')
