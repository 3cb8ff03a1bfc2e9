-- uses: broad_hits
SELECT * EXCLUDE (run_id, snapshot_date, search_term, location_id, raw, ingestion_ts)
FROM broad_hits
