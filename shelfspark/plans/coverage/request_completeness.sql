-- uses: read_responses, term_tiers
WITH requested AS (
    SELECT snapshot_date, location_id,
        trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term,
        bool_or(fault IS NULL) AS readable
    FROM read_responses
    WHERE feed = 'broad'
    GROUP BY ALL
), grid AS (
    SELECT snapshot_date, location_id, term
    FROM (SELECT DISTINCT snapshot_date FROM requested), store_locations, term_tiers
)
SELECT snapshot_date, location_id, count(*) AS planned, count(*) FILTER (readable) AS answered,
    count(*) FILTER (NOT readable) AS failed, count(*) FILTER (readable IS NULL) AS missing
FROM grid LEFT JOIN requested USING (snapshot_date, location_id, term)
GROUP BY ALL
