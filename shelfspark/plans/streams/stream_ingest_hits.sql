-- uses: broad_hits
SELECT * EXCLUDE (run_id) FROM broad_hits
