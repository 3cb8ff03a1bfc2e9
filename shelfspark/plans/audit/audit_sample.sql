-- uses: number_and_batch
SELECT * FROM number_and_batch WHERE idx < 1000
