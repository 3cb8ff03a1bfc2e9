-- uses: rule_forms, term_tiers
SELECT problem, term AS subject, rule_pos, draft FROM rule_forms WHERE problem IS NOT NULL
UNION ALL
SELECT 'no_terms', NULL, NULL, NULL WHERE NOT EXISTS (FROM term_tiers)
UNION ALL
SELECT 'no_categories', NULL, NULL, NULL WHERE NOT EXISTS (FROM bucket_categories)
UNION ALL
SELECT 'missing_expected_category', bucket_key, NULL, NULL
FROM bucket_categories
WHERE coalesce(expected_category, '') = ''
UNION ALL
SELECT DISTINCT 'bucket_without_category', bucket_key, NULL, NULL
FROM term_tiers ANTI JOIN bucket_categories USING (bucket_key)
