-- uses: scored_hits, term_tiers
SELECT term, count(kept) AS hits, count(*) FILTER (kept) AS passing_hits,
    max(snapshot_date) AS last_hit_date, max(snapshot_date) FILTER (kept) AS last_passing_date,
    CASE WHEN hits = 0 THEN 'never_collected' WHEN passing_hits = 0 THEN 'lost' ELSE 'curated' END
        AS status
FROM term_tiers LEFT JOIN scored_hits USING (term)
GROUP BY term
