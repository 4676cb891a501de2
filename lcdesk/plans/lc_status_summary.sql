-- needs: receipt_store
-- uses: invoice_reconciliation
SELECT lc_no, status, count(*) AS invoices, CAST(sum(invoice_amount) AS DECIMAL(18,2)) AS invoice_amount_total
FROM invoice_reconciliation GROUP BY ALL
