-- needs: receipt_store
-- uses: invoice_reconciliation
SELECT invoice_no, status, due_date, billing_no, lc_no, invoice_amount, receipt_amount, receipt_issued
FROM invoice_reconciliation WHERE regexp_matches(invoice_no, '^202409')
