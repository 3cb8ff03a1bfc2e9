-- uses: term_tiers, distinct_terms
SELECT term FROM term_tiers INTERSECT SELECT term FROM distinct_terms
