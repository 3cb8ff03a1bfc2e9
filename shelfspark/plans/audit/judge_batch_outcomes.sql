-- uses: read_calls
WITH batches AS (
    SELECT count(DISTINCT attempt) AS attempts,
        coalesce(
            first(call_id ORDER BY attempt, call_id) FILTER (failure IS NULL),
            last(call_id ORDER BY attempt, call_id)
        ) AS call_id
    FROM read_calls
    GROUP BY audit_id, search_term, batch_no
)
SELECT audit_id, search_term, batch_no, call_id, attempts, failure IS NULL AS answered, failure
FROM batches JOIN read_calls USING (call_id)
