-- needs: receipt_store
-- uses: lc_balances
SELECT lc_no, applicant_code, currency, expiry_date, outstanding_amount,
       CAST(expiry_date - DATE '2024-10-31' AS INTEGER) AS days_to_expiry
FROM lc_balances
WHERE expiry_date BETWEEN DATE '2024-10-31' AND DATE '2024-11-30' AND outstanding_amount > 0
