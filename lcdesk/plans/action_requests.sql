-- needs: advice_store, receipt_store
-- uses: invoice_reconciliation, counterparty_store
-- What each open invoice asks of its buyer, with the buyer's sales representative.
WITH a AS (
    SELECT lc_no, applicant_biz_no, row_number() OVER (PARTITION BY lc_no ORDER BY notification_date DESC, doc_no DESC) AS rn
    FROM advice_store
)
SELECT r.invoice_no,
       CASE r.status WHEN 'LC_EXPIRED' THEN 'EXTEND_LC' WHEN 'RECEIPT_MISSING' THEN 'ISSUE_RECEIPT' ELSE 'REISSUE_RECEIPT' END AS request,
       r.status, r.lc_no, r.lc_missing, r.lc_expiry_date, r.invoice_issue_date, r.receipt_issue_date,
       r.invoice_currency, r.invoice_amount, c.name AS buyer_name, c.sales_rep, c.sales_rep_id
FROM invoice_reconciliation r
LEFT JOIN a ON a.lc_no = r.lc_no AND a.rn = 1
LEFT JOIN counterparty_store c ON c.biz_no = a.applicant_biz_no
WHERE r.status IN ('LC_EXPIRED', 'RECEIPT_MISSING', 'RECEIPT_FUTURE_DATED', 'RECEIPT_STALE')
