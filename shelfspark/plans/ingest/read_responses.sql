SELECT *,
    (run_ts AT TIME ZONE 'UTC')::DATE AS snapshot_date,
    CASE
        WHEN status >= 500 THEN 'server_error'
        WHEN status >= 400 THEN 'client_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    END AS fault,
    fault IS NOT NULL AND (feed <> 'broad' OR status < 500) AS fatal,
    coalesce(CASE WHEN fault IS NULL THEN json_extract(document, '$.data[*]') END, []) AS products
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM search_responses)
