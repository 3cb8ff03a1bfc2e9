SELECT categories, hits,
    [
        regexp_replace(lower(trim(piece)), '[^a-z0-9]+', ' ', 'g')
        FOR piece IN string_split(
            regexp_replace(coalesce(categories, ''), '[\s\v\x85\pZ]', ' ', 'g'), ','
        ) IF trim(piece) <> ''
    ] AS categories_norm
FROM (SELECT categories, count(*) AS hits FROM search_hits GROUP BY categories)
