SELECT record_id, retailer, run_zipcode, hit_pos,
    (run_ts AT TIME ZONE 'UTC')::DATE AS snapshot_date,
    if(json_exists(payload, '$.site'), payload ->> 'site', '') AS site,
    if(json_exists(payload, '$.zipcode'), payload ->> 'zipcode', '') AS zipcode,
    if(json_exists(payload, '$.category'), payload ->> 'category', '') AS category,
    if(json_exists(payload, '$.query'), payload ->> 'query', '') AS search_term,
    if(json_exists(payload, '$.name'), payload ->> 'name', '') AS product_name,
    payload ->> 'price' AS price,
    if(json_exists(payload, '$.url'), payload ->> 'url', '') AS product_url,
    payload ->> 'store_name' AS store_name,
    CASE
        WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+'
            THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
        WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'
            THEN try_cast(time_text AS TIMESTAMPTZ)
    END AS scraped_at,
    run_ts AS ingestion_ts,
    payload AS raw
FROM (SELECT *, payload ->> 'scraped_at' AS time_text FROM scraper_records)
