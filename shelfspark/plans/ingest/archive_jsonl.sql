-- uses: basket_snapshot
SELECT * FROM basket_snapshot
