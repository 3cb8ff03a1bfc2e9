-- uses: logged_verdicts
SELECT * EXCLUDE (call_id, called_at) FROM logged_verdicts
