SELECT snapshot_ts, location_id, raw_payload, 'locations' AS source,
    NULL::VARCHAR AS ingestion_run_id,
    CASE
        WHEN snapshot_ts IS NULL THEN 'null_snapshot_ts'
        WHEN raw_payload IS NULL THEN 'null_raw_payload'
        WHEN NOT json_valid(raw_payload) THEN 'invalid_json'
    END AS problem
FROM store_locations
