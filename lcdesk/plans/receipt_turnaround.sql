-- needs: receipt_store
-- uses: invoice_reconciliation, registered_lc_store
SELECT l.applicant_code, count(*) AS invoices,
       avg(r.receipt_issue_date - r.invoice_issue_date) AS avg_days,
       CAST(max(r.receipt_issue_date - r.invoice_issue_date) AS INTEGER) AS max_days
FROM invoice_reconciliation r LEFT JOIN registered_lc_store l ON l.lc_no = r.lc_no
WHERE r.receipt_issued GROUP BY ALL
