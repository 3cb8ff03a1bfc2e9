-- uses: curated
SELECT term, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS offers
FROM curated
WHERE price > 0
GROUP BY ALL
