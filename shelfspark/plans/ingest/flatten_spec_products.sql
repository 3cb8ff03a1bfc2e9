-- uses: spec_candidates
SELECT * EXCLUDE (response_id, hit_pos, run_id) FROM spec_candidates
