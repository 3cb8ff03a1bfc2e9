-- uses: conform_table
SELECT * EXCLUDE (problem) FROM conform_table WHERE problem IS NULL
