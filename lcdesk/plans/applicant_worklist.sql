-- needs: receipt_store
-- uses: invoice_reconciliation, registered_lc_store
SELECT l.applicant_code, r.status, count(*) AS invoices,
       CAST(sum(r.invoice_amount) AS DECIMAL(18,2)) AS invoice_amount_total, min(r.due_date) AS earliest_due_date
FROM invoice_reconciliation r LEFT JOIN registered_lc_store l ON l.lc_no = r.lc_no
WHERE r.status <> 'NEGOTIATED'
GROUP BY ALL
