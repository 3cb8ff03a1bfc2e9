-- uses: termed_hits
SELECT search_term, count(*) AS hits, term FROM termed_hits GROUP BY ALL
