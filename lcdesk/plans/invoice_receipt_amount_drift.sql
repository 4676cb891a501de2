-- needs: receipt_store
-- uses: invoice_reconciliation, registered_lc_store
SELECT l.applicant_code, strftime(r.invoice_issue_date, '%Y-%m') AS invoice_month, count(*) AS invoices,
       count(*) FILTER (WHERE NOT r.amount_match) AS mismatched,
       CAST(sum(r.receipt_amount - r.invoice_amount) AS DECIMAL(18,2)) AS drift_total
FROM invoice_reconciliation r LEFT JOIN registered_lc_store l ON l.lc_no = r.lc_no
WHERE r.receipt_issued GROUP BY ALL
