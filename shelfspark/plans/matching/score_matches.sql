-- uses: scored_hits
SELECT snapshot_date, location_id, search_term, product_id, ingestion_ts, description,
    match_strategy, matched_all_tokens, matched_category, passed_none_of
FROM scored_hits
