-- uses: curated
SELECT term, count(DISTINCT [coalesce(description, ''), coalesce(categories, '')]) AS population,
    population / least(population, 25) AS weight, least(population, 25) AS count
FROM curated
GROUP BY term
