-- needs: receipt_store
-- uses: lc_balances
SELECT currency, count(*) AS lcs, CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_total,
       count(*) FILTER (WHERE outstanding_amount > 0) AS positive_lcs,
       count(*) FILTER (WHERE outstanding_amount < 0) AS negative_lcs
FROM lc_balances GROUP BY ALL
