-- uses: coverage_report, distinct_terms, curated_terms
SELECT (SELECT count(*) FROM distinct_terms) AS raw_terms,
    (SELECT count(*) FROM curated_terms) AS curated_terms,
    count(*) AS catalog_terms,
    count(*) FILTER (status <> 'never_collected') AS collected,
    count(*) FILTER (status = 'lost') AS lost,
    count(*) FILTER (status = 'never_collected') AS never_collected
FROM coverage_report
