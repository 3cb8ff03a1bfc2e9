-- uses: scored_hit_versions
SELECT * FROM scored_hit_versions WHERE NOT proposed
