WITH payloads AS (
    SELECT raw, count(*) AS hits, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM search_hits
    GROUP BY raw
), found AS (
    SELECT DISTINCT p.*,
        regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
        CASE
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN node.type = 'VARCHAR' THEN 'string'
            ELSE lower(node.type)
        END AS json_type
    FROM payloads p, json_tree(p.raw) node
    WHERE node.fullkey <> '$'
)
SELECT path, json_type, sum(hits)::BIGINT AS hits,
    sum(hits) / (SELECT count(*) FROM search_hits) AS share,
    min(first_date) AS first_date, max(last_date) AS last_date
FROM found
GROUP BY path, json_type
