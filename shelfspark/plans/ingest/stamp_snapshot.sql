-- uses: read_responses
SELECT response_id, run_id, fetched_at, run_ts AS ingestion_ts, snapshot_date FROM read_responses
