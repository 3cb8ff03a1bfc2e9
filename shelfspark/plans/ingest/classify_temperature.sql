SELECT temperature, count(*) AS hits,
    CASE
        WHEN temperature ILIKE '%frozen%' THEN 'FROZEN'
        WHEN temperature ILIKE '%refriger%' THEN 'REFRIGERATED'
        WHEN temperature ILIKE '%ambient%' THEN 'AMBIENT'
    END AS temperature_class
FROM search_hits
GROUP BY temperature
