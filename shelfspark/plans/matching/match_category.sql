-- uses: scored_hits
SELECT term, expected_category, categories, matched_category, count(*) AS hits
FROM scored_hits
GROUP BY ALL
