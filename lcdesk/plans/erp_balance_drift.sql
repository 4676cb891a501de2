-- needs: receipt_store
-- uses: lc_balances
SELECT lc_no, currency, erp_balance, outstanding_amount,
       CAST(erp_balance - outstanding_amount AS DECIMAL(18,2)) AS drift
FROM lc_balances WHERE erp_balance <> outstanding_amount
