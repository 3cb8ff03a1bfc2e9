SELECT description, count(*) AS hits,
    coalesce(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g'), '') AS plain_text
FROM search_hits
GROUP BY description
