-- needs: receipt_store
-- uses: lc_balances
SELECT lc_no, currency, expiry_date, opened_amount, negotiated_amount, outstanding_amount, applicant_code
FROM lc_balances WHERE outstanding_amount > 0
