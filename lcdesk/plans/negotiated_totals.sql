-- needs: receipt_store
-- uses: invoice_reconciliation
-- Receipt amounts of negotiated invoices per non-null L/C number.
SELECT lc_no, CAST(coalesce(sum(receipt_amount), 0) AS DECIMAL(18,2)) AS negotiated_amount, count(*) AS invoices
FROM invoice_reconciliation WHERE status = 'NEGOTIATED' AND lc_no IS NOT NULL GROUP BY lc_no
