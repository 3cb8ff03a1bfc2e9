-- uses: term_tiers, distinct_terms
SELECT term FROM term_tiers EXCEPT SELECT term FROM distinct_terms
