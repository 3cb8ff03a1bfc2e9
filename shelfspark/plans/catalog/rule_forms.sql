SELECT term, rule_pos, draft, match_strategy,
    lists[1] AS any_of_tokens, lists[2] AS require_any_of_tokens,
    lists[3] AS require_all_of_tokens, lists[4] AS none_of_tokens, lists[5] AS strip_tokens,
    CASE
        WHEN match_strategy = 'all_tokens' THEN NULL
        WHEN own_list IS NULL THEN 'unknown_strategy'
        WHEN len(lists[own_list]) = 0 THEN 'empty_list'
    END AS problem
FROM (
    SELECT rule_pos, draft,
        trim(regexp_replace(lower(term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term,
        coalesce(
            lower(regexp_replace(strategy, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
            'all_tokens'
        ) AS match_strategy,
        list_position(['any_of', 'require_any_of', 'require_all_of', 'none_of'], match_strategy)
            AS own_list,
        [
            [
                trim(regexp_replace(lower(phrase), '[^a-z0-9]+', ' ', 'g'))
                FOR phrase IN coalesce(phrases, []) IF regexp_matches(lower(phrase), '[a-z0-9]')
            ]
            FOR phrases IN [any_of, require_any_of, require_all_of, none_of, strip_tokens]
        ] AS lists
    FROM term_rules
)
WHERE term <> ''
