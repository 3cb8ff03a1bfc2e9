-- uses: curated
SELECT DISTINCT search_term, description, categories FROM curated WHERE search_term = term
