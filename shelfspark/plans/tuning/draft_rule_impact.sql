-- uses: scored_hit_versions
SELECT term, description, categories, if(bool_or(proposed), 'gained', 'lost') AS effect,
    count(*) AS hits, count(DISTINCT location_id) AS stores
FROM scored_hit_versions
WHERE kept
GROUP BY term, description, categories
HAVING count(DISTINCT proposed) = 1
