-- uses: spec_candidates, filter_by_spec, read_responses
SELECT c.* EXCLUDE (response_id, hit_pos, run_id)
FROM spec_candidates c JOIN filter_by_spec f USING (response_id, hit_pos)
WHERE f.verdict = 'accepted' AND c.run_id NOT IN (SELECT run_id FROM read_responses WHERE fatal)
