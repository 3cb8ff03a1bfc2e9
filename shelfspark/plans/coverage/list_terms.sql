-- uses: coverage_report
SELECT * FROM coverage_report WHERE status <> 'curated' AND list_pos <= 500
