-- uses: read_calls
WITH results AS (
    SELECT call_id, unnest(results) AS result,
        (generate_subscripts(results, 1) - 1)::INT AS result_pos
    FROM read_calls
    WHERE failure IS NULL
), given AS (
    SELECT *, coalesce(result ->> 'label', '') AS raw_label,
        coalesce(result ->> 'reason', '') AS raw_reason,
        upper(regexp_replace(raw_label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS given_label,
        regexp_replace(raw_reason, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS given_reason,
        given_label IN ('PASS', 'FAIL', 'UNCLEAR') AS valid
    FROM results
)
SELECT call_id, result_pos, (result ->> 'idx')::BIGINT AS idx,
    if(valid, given_label, 'UNCLEAR') AS label,
    if(valid OR given_reason <> '', given_reason, 'Invalid label returned') AS reason
FROM given
