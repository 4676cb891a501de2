-- needs: receipt_store
-- uses: lc_balances
SELECT lc_no, currency, expiry_date, opened_amount, negotiated_amount, outstanding_amount, applicant_code,
       row_number() OVER (ORDER BY expiry_date ASC NULLS LAST, lc_no) AS sort_rank
FROM lc_balances WHERE regexp_matches(lc_no, '2408')
