SELECT *,
    json_extract(document, '$.results[*]') AS results,
    CASE
        WHEN error_type IS NOT NULL THEN error_type
        WHEN document IS NULL THEN 'JSONDecodeError'
        WHEN json_type(document) <> 'OBJECT' THEN 'AttributeError'
        WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'ValueError'
        WHEN len([r FOR r IN results IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'AttributeError'
    END AS failure
FROM (
    SELECT *, regexp_replace(reply, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
        CASE WHEN json_valid(text) THEN text END AS document
    FROM judge_calls
)
