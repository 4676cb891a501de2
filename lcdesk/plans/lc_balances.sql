-- needs: receipt_store
-- uses: registered_lc_store, invoice_reconciliation
-- Per registered L/C: opened, negotiated (receipts of negotiated invoices) and outstanding amounts.
WITH t AS (
    SELECT lc_no, sum(receipt_amount) AS s FROM invoice_reconciliation
    WHERE status = 'NEGOTIATED' AND lc_no IS NOT NULL GROUP BY lc_no
)
SELECT l.amount AS opened_amount,
       CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS negotiated_amount,
       CAST(l.amount - coalesce(t.s, 0) AS DECIMAL(18,2)) AS outstanding_amount,
       l.lc_no, l.currency, l.amount, l.erp_balance, l.applicant_code, l.payment_code, l.payment_text,
       l.incoterms, l.open_date, l.delivery_date, l.expiry_date, l.partial_prohibited
FROM registered_lc_store l LEFT JOIN t ON t.lc_no = l.lc_no
