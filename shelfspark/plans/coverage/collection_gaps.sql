-- uses: termed_hits
SELECT location_id, term, snapshot_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - snapshot_date - 1)::INT AS missing_days
FROM (
    SELECT *,
        lead(snapshot_date) OVER (PARTITION BY location_id, term ORDER BY snapshot_date)
            AS next_date
    FROM (SELECT DISTINCT location_id, term, snapshot_date FROM termed_hits WHERE term <> '')
)
WHERE next_date > snapshot_date + 1
