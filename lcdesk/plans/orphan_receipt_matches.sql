-- needs: receipt_store
-- uses: invoice_store, orphan_receipts
-- Receipts without an invoice, with the invoices without a receipt that agree in four values.
SELECT o.doc_no, o.lc_no, o.invoice_no AS receipt_invoice_no, count(i.invoice_no) AS candidates,
       CASE WHEN count(i.invoice_no) = 1 THEN min(i.invoice_no) END AS suggested_invoice_no
FROM orphan_receipts o
LEFT JOIN (SELECT * FROM invoice_store x WHERE NOT EXISTS (SELECT 1 FROM receipt_store r WHERE r.invoice_no = x.invoice_no)) i
    ON i.lc_no = o.lc_no AND o.lc_no <> '' AND i.currency = o.currency AND i.amount = o.amount AND i.issue_date = o.acceptance_date
GROUP BY o.doc_no, o.lc_no, o.invoice_no
