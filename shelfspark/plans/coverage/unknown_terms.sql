-- uses: termed_hits, term_tiers
-- levenshtein counts bytes here, so each character outside ASCII is first made a single one.
WITH unknown AS (
    SELECT term, count(*) AS hits, count(DISTINCT location_id) AS stores,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM termed_hits ANTI JOIN term_tiers USING (term)
    GROUP BY term
), compared AS (
    SELECT u.term, c.term AS suggestion,
        coalesce(array_to_string(regexp_extract_all(u.term || c.term, '[^ -~]'), ''), '') AS wide,
        levenshtein(
            translate(u.term, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(c.term, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INT AS distance
    FROM unknown u, term_tiers c
    WHERE u.term <> ''
)
SELECT u.*, suggestion, distance
FROM unknown u LEFT JOIN (FROM compared WHERE distance <= 2) USING (term)
QUALIFY row_number() OVER (PARTITION BY u.term ORDER BY distance, suggestion) = 1
