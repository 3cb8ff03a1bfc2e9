-- uses: broad_hits, read_responses
SELECT * EXCLUDE (response_id, hit_pos, run_id)
FROM broad_hits
WHERE run_id NOT IN (SELECT run_id FROM read_responses WHERE fatal)
