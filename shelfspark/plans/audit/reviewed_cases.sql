SELECT *, trim(regexp_replace(lower(search_term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term
FROM match_labels
QUALIFY row_number() OVER (
    PARTITION BY term, coalesce(description, ''), coalesce(categories, '')
    ORDER BY labelled_at DESC, label_id DESC
) = 1
