-- uses: rule_forms, term_tiers
-- The term map twice: under the rules in force, and with the valid drafts adopted.
SELECT v.proposed, t.term, t.bucket_key, c.expected_category,
    coalesce(r.match_strategy, 'all_tokens') AS match_strategy,
    coalesce(r.any_of_tokens, []) AS any_of_tokens,
    coalesce(r.require_any_of_tokens, []) AS require_any_of_tokens,
    coalesce(r.require_all_of_tokens, []) AS require_all_of_tokens,
    coalesce(r.none_of_tokens, []) AS none_of_tokens,
    coalesce(r.strip_tokens, []) AS strip_tokens
FROM term_tiers t
JOIN bucket_categories c USING (bucket_key)
JOIN (VALUES (false), (true)) v(proposed) ON true
LEFT JOIN (
    SELECT *, unnest(if(draft, [true], [false, true])) AS proposed
    FROM rule_forms
    WHERE problem IS NULL
) r ON r.term = t.term AND r.proposed = v.proposed
QUALIFY row_number() OVER (
    PARTITION BY v.proposed, t.term ORDER BY r.draft DESC, r.rule_pos DESC
) = 1
