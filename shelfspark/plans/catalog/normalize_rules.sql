-- uses: rule_forms
SELECT term AS search_term_norm, * EXCLUDE (term, rule_pos, draft, problem)
FROM rule_forms
WHERE NOT draft
QUALIFY rule_pos = max(rule_pos) OVER (PARTITION BY term)
