-- uses: curate_products
SELECT * FROM curate_products
