-- uses: curated, curate_scraped_listings
WITH listed AS (
    SELECT snapshot_date, retailer, zipcode, term, count(*) AS listings,
        median(amount) AS listing_median
    FROM curate_scraped_listings
    WHERE amount > 0
    GROUP BY ALL
), chain AS (
    SELECT zipcode, term, snapshot_date AS chain_date, median(price) AS chain_median
    FROM curated JOIN store_locations USING (location_id)
    WHERE price > 0
    GROUP BY ALL
)
SELECT l.*, chain_date, chain_median, listing_median / chain_median AS price_ratio
FROM listed l
LEFT JOIN chain c
    ON c.zipcode = l.zipcode AND c.term = l.term
    AND chain_date BETWEEN l.snapshot_date - 3 AND l.snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY l.snapshot_date, l.retailer, l.zipcode, l.term ORDER BY chain_date DESC
) = 1
