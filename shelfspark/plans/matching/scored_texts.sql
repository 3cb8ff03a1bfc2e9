-- uses: term_map_versions, broad_hits
-- The match flags of every text in any input table, under both versions of the rules.
WITH texts AS (
    SELECT search_term, description, categories FROM broad_hits
    UNION
    SELECT search_term, description, categories FROM search_hits
    UNION
    SELECT search_term, description, categories FROM match_labels
    UNION
    SELECT payload ->> 'query', payload ->> 'name', NULL FROM scraper_records
), plain AS (
    SELECT *,
        trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term,
        regexp_extract_all(lower(search_term), '[a-z0-9]+') AS term_tokens,
        coalesce(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g'), '') AS plain_text,
        [
            regexp_replace(lower(trim(piece)), '[^a-z0-9]+', ' ', 'g')
            FOR piece IN string_split(
                regexp_replace(coalesce(categories, ''), '[\s\v\x85\pZ]', ' ', 'g'), ','
            ) IF trim(piece) <> ''
        ] AS categories_norm
    FROM texts
), stripped AS (
    SELECT *,
        if(
            len(strip_tokens) = 0,
            plain_text,
            regexp_replace(
                plain_text, '(^| )(' || array_to_string(strip_tokens, '|') || ')( |$)', ' ', 'g'
            )
        ) AS description_norm,
        CASE match_strategy
            WHEN 'all_tokens' THEN term_tokens
            WHEN 'any_of' THEN any_of_tokens
            WHEN 'require_any_of' THEN require_any_of_tokens
            WHEN 'require_all_of' THEN require_all_of_tokens
            WHEN 'none_of' THEN none_of_tokens
        END AS phrases
    FROM plain JOIN term_map_versions USING (term)
)
SELECT *,
    len([p FOR p IN phrases IF contains(description_norm, p)]) AS found,
    CASE match_strategy
        WHEN 'all_tokens' THEN found = len(phrases)
        WHEN 'require_all_of' THEN found = len(phrases) AND found > 0
        WHEN 'none_of' THEN found = 0
        ELSE found > 0
    END AS matched_all_tokens,
    contains(
        coalesce(regexp_replace(lower(categories), '[^a-z0-9]+', ' ', 'g'), ''),
        regexp_replace(lower(expected_category), '[^a-z0-9]+', ' ', 'g')
    ) AS matched_category,
    list_distinct([p FOR p IN none_of_tokens IF contains(description_norm, p)]) AS vetoes,
    len(vetoes) = 0 AS passed_none_of,
    matched_all_tokens AND matched_category AND passed_none_of AS kept
FROM stripped
