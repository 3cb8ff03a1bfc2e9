SELECT *, coalesce(trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')), '') AS term
FROM search_hits
