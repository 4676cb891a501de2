-- needs: receipt_store
-- uses: lc_balances
SELECT lc_no, applicant_code, currency, opened_amount, negotiated_amount,
       CAST(-outstanding_amount AS DECIMAL(18,2)) AS overdrawn_by
FROM lc_balances WHERE outstanding_amount < 0
