-- uses: judge_batch_outcomes, clean_verdicts
WITH items AS (
    SELECT o.*, c.called_at, unnest(c.batch_items, recursive := true)
    FROM judge_batch_outcomes o JOIN judge_calls c USING (call_id)
), decisions AS (
    SELECT * FROM clean_verdicts
    QUALIFY row_number() OVER (PARTITION BY call_id, idx ORDER BY result_pos DESC) = 1
)
SELECT audit_id, search_term, batch_no, idx, coalesce(label, 'UNCLEAR') AS label,
    coalesce(reason, 'LLM error: ' || failure, 'Missing idx in model output') AS reason,
    description, categories, call_id, called_at
FROM items LEFT JOIN decisions USING (call_id, idx)
