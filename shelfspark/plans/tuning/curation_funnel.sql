-- uses: scored_hits
SELECT snapshot_date, term, count(*) AS hits,
    count(*) FILTER (NOT matched_category) AS wrong_category,
    count(*) FILTER (matched_category AND NOT matched_all_tokens) AS no_text_match,
    count(*) FILTER (matched_category AND matched_all_tokens AND NOT passed_none_of) AS vetoed,
    count(*) FILTER (kept) - count(DISTINCT [location_id, search_term, product_id]) FILTER (kept)
        AS superseded,
    count(DISTINCT [location_id, search_term, product_id]) FILTER (kept) AS curated
FROM scored_hits
GROUP BY ALL
