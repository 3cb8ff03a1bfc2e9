SELECT retailer, zipcode, request_date,
    concat_ws('_', retailer, zipcode, strftime(request_date, '%Y-%m-%d')) AS run_key,
    min(polled_at) AS first_polled_at
FROM (
    SELECT *, unnest(zipcodes) AS zipcode, (polled_at AT TIME ZONE 'UTC')::DATE AS request_date
    FROM sensor_polls
)
WHERE zipcode IS NOT NULL
GROUP BY retailer, zipcode, request_date
