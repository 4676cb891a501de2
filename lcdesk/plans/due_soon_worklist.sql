-- needs: receipt_store
-- uses: invoice_reconciliation
-- Invoices to negotiate by 2024-11-05, with the Monday-Friday days left after 2024-10-31.
SELECT invoice_no, billing_no, lc_no, due_date, invoice_currency, invoice_amount,
       CAST((SELECT count(*) FROM range(DATE '2024-11-01', due_date + 1, INTERVAL 1 DAY) t(d)
             WHERE isodow(d) <= 5) AS INTEGER) AS business_days_left
FROM invoice_reconciliation
WHERE status = 'NEGOTIATE_BY_DUE_DATE' AND due_date <= DATE '2024-11-05'
