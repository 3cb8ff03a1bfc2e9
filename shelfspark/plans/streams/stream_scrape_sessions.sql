-- uses: read_listings
WITH timed AS (
    SELECT retailer, run_zipcode, scraped_at, raw ->> 'query' AS query,
        epoch_us(scraped_at) - lag(epoch_us(scraped_at)) OVER (
            PARTITION BY retailer, run_zipcode ORDER BY scraped_at
        ) AS pause
    FROM read_listings
    WHERE scraped_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 300000000) OVER (
            PARTITION BY retailer, run_zipcode ORDER BY scraped_at
        ) AS session_no
    FROM timed
)
SELECT retailer, run_zipcode AS zipcode, min(scraped_at) AS session_start,
    max(scraped_at) AS session_end, count(*) AS records, count(DISTINCT query) AS queries
FROM numbered
GROUP BY retailer, run_zipcode, session_no
