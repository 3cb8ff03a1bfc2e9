-- uses: terms_collected, curated_terms
SELECT term FROM terms_collected EXCEPT SELECT term FROM curated_terms
