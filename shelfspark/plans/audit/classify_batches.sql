-- uses: audit_sample
SELECT search_term, batch_no::INT AS batch_no, if(answered, 1, 5)::BIGINT AS attempts, answered,
    CASE WHEN NOT answered THEN 'ValueError' END AS failure
FROM (
    SELECT DISTINCT search_term, batch_no, regexp_matches(search_term, '[a-z]') AS answered
    FROM audit_sample
)
