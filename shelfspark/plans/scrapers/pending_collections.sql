-- uses: raised_requests
SELECT * FROM raised_requests q
WHERE NOT EXISTS (
    FROM scraper_records r
    WHERE r.retailer = q.retailer AND r.run_zipcode = q.zipcode
        AND (r.run_ts AT TIME ZONE 'UTC')::DATE = q.request_date
)
