SELECT categories, hits,
    [
        trim(regexp_replace(lower(label), '[^a-z0-9]+', ' ', 'g'))
        FOR label IN coalesce(categories, [])
    ] AS categories_norm
FROM (
    SELECT (raw -> 'categories')::VARCHAR[] AS categories, count(*) AS hits
    FROM search_hits
    GROUP BY 1
)
