-- needs: receipt_store
-- uses: lc_balances
SELECT applicant_code, currency, count(*) AS lcs,
       CAST(sum(opened_amount) AS DECIMAL(18,2)) AS opened_total,
       CAST(sum(negotiated_amount) AS DECIMAL(18,2)) AS negotiated_total,
       CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_total
FROM lc_balances GROUP BY ALL
