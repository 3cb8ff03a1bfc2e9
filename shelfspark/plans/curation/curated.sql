-- uses: curated_versions
SELECT * FROM curated_versions WHERE NOT proposed
