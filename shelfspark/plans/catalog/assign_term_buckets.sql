-- uses: term_tiers
SELECT term AS search_term_norm, bucket_key FROM term_tiers
