-- uses: logged_verdicts
SELECT search_term, idx, label, reason, description, categories FROM logged_verdicts
