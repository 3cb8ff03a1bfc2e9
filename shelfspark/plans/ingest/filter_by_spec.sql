-- uses: spec_candidates
SELECT c.response_id, c.hit_pos, t.entry_id, c.raw_product_id AS product_id,
    [
        trim(regexp_replace(lower(label), '[^a-z0-9]+', ' ', 'g'))
        FOR label IN coalesce(c.categories, [])
    ] AS categories_norm,
    c.temperature,
    CASE
        WHEN list_contains(
            categories_norm, trim(regexp_replace(lower(t.category), '[^a-z0-9]+', ' ', 'g'))
        ) IS NOT TRUE THEN 'wrong_category'
        WHEN (c.temperature = t.temperature) IS NOT TRUE THEN 'wrong_temperature'
        WHEN (c.snap_eligible = t.snap_eligible) IS NOT TRUE THEN 'wrong_snap'
        ELSE 'accepted'
    END AS verdict
FROM spec_candidates c JOIN tracked_products t USING (search_term)
WHERE t.feed = 'spec'
