WITH names AS (
    SELECT product_name, list_distinct(regexp_extract_all(lower(product_name), '[a-z0-9]+')) AS a
    FROM (SELECT DISTINCT payload ->> 'name' AS product_name FROM scraper_records)
), descriptions AS (
    SELECT list_distinct(regexp_extract_all(lower(description), '[a-z0-9]+')) AS b
    FROM (SELECT DISTINCT description FROM search_hits WHERE product_id IS NOT NULL)
)
SELECT product_name, max(len(list_intersect(a, b)) / len(list_distinct(a || b))) AS similarity
FROM names, descriptions
WHERE list_has_any(a, b)
GROUP BY product_name
HAVING similarity >= 0.7
