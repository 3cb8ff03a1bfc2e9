WITH per_key AS (
    SELECT snapshot_date, location_id, count(*) AS versions, count(DISTINCT price) AS prices
    FROM (SELECT DISTINCT * FROM search_hits)
    GROUP BY snapshot_date, location_id, search_term, product_id
), per_day AS (
    SELECT snapshot_date, location_id, count(*) AS hits, count(DISTINCT ingestion_ts) AS runs
    FROM search_hits
    GROUP BY ALL
)
SELECT snapshot_date, location_id, hits, runs, (hits - sum(versions))::BIGINT AS exact_copies,
    count(*) AS hit_keys, (sum(versions) - count(*))::BIGINT AS superseded,
    count(*) FILTER (prices > 1) AS price_conflicts
FROM per_day JOIN per_key USING (snapshot_date, location_id)
GROUP BY snapshot_date, location_id, hits, runs
