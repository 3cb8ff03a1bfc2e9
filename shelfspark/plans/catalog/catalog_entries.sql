SELECT *, trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term
FROM (
    SELECT bucket_pos, bucket_key, 'breadth' AS tier, unnest(breadth) AS search_term,
        generate_subscripts(breadth, 1) AS list_pos
    FROM term_buckets
    UNION ALL
    SELECT bucket_pos, bucket_key, 'drilldown', unnest(drilldown), generate_subscripts(drilldown, 1)
    FROM term_buckets
)
WHERE search_term IS NOT NULL
