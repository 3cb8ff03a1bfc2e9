-- uses: read_responses
SELECT feed, to_timestamp((epoch_us(fetched_at) // 300000000 - back) * 300) AS window_start,
    count(*) AS responses,
    count(*) FILTER (fault = 'server_error') AS server_errors,
    count(*) FILTER (fault = 'client_error') AS client_errors,
    count(*) FILTER (fault = 'unreadable') AS unreadable,
    count(*) FILTER (fault IS NULL AND len(products) = 0) AS empty_results,
    count(fault) / count(*) AS error_rate
FROM read_responses, range(2) slides(back)
GROUP BY 1, 2
