-- uses: number_and_batch, term_tiers
SELECT *, (sum(sampled_rows) OVER ())::BIGINT AS total_rows,
    count(*) FILTER (sampled_rows = 0) OVER () AS empty_terms
FROM (
    SELECT term AS search_term, count(idx) AS distinct_rows,
        count(*) FILTER (idx < 1000) AS sampled_rows,
        count(DISTINCT batch_no) FILTER (idx < 1000) AS batches
    FROM term_tiers LEFT JOIN number_and_batch n ON n.search_term = term
    GROUP BY term
)
