-- uses: filter_by_spec, read_responses
WITH judged AS (
    SELECT response_id, count_if(verdict = 'accepted') AS accepted,
        count_if(verdict <> 'accepted') AS rejected
    FROM filter_by_spec
    GROUP BY response_id
), runs AS (
    SELECT run_id, feed, count(*) AS responses, count(DISTINCT location_id) AS stores,
        count(DISTINCT search_term) AS terms,
        sum(least(len(products), if(feed = 'broad', 25, 10)))::BIGINT AS candidates,
        bool_or(fatal) AS failed,
        coalesce(sum(accepted), 0)::BIGINT AS accepted,
        coalesce(sum(rejected), 0)::BIGINT AS rejected
    FROM read_responses LEFT JOIN judged USING (response_id)
    WHERE feed IN ('broad', 'spec')
    GROUP BY run_id, feed
)
SELECT * EXCLUDE (failed, accepted, rejected),
    CASE WHEN failed THEN 0 WHEN feed = 'broad' THEN candidates ELSE accepted END AS rows_inserted,
    if(failed, 0, rejected) AS rows_rejected,
    CASE WHEN failed THEN 'failed' WHEN rows_inserted = 0 THEN 'empty' ELSE 'loaded' END AS outcome
FROM runs
