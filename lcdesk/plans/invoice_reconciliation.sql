-- needs: receipt_store
-- uses: invoice_store, registered_lc_store, negotiation_store
-- One row per invoice with its current receipt, registered L/C and negotiation, checks,
-- due date and status for the report date 2024-10-31.
WITH rc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY doc_no DESC) AS rn FROM receipt_store
    ) WHERE rn = 1
), j AS (
    SELECT i.invoice_no, i.issue_date AS invoice_issue_date, i.currency AS invoice_currency,
           i.amount AS invoice_amount, i.billing_no, i.lc_no,
           r.invoice_no AS receipt_invoice_no, r.issue_date AS receipt_issue_date,
           r.acceptance_date AS receipt_acceptance_date, r.amount AS receipt_amount,
           r.currency AS receipt_currency, r.remarks AS receipt_remarks,
           l.lc_no AS reg_lc_no, l.expiry_date AS lc_expiry_date, l.delivery_date AS lc_delivery_date,
           n.negotiation_date,
           r.issue_date + CAST(7 - greatest(isodow(r.issue_date) - 5, 0) AS INTEGER) AS deadline
    FROM invoice_store i
    LEFT JOIN rc r ON r.invoice_no = i.invoice_no
    LEFT JOIN registered_lc_store l ON l.lc_no = i.lc_no
    LEFT JOIN negotiation_store n ON n.billing_no = i.billing_no
)
SELECT CASE WHEN negotiation_date IS NOT NULL THEN 'NEGOTIATED'
            WHEN lc_expiry_date IS NULL OR lc_expiry_date < DATE '2024-10-31' THEN 'LC_EXPIRED'
            WHEN receipt_invoice_no IS NULL THEN 'RECEIPT_MISSING'
            WHEN receipt_issue_date > DATE '2024-10-31' THEN 'RECEIPT_FUTURE_DATED'
            WHEN receipt_issue_date IS NULL OR deadline <= DATE '2024-10-31' THEN 'RECEIPT_STALE'
            ELSE 'NEGOTIATE_BY_DUE_DATE' END AS status,
       negotiation_date,
       CASE WHEN lc_expiry_date IS NULL THEN NULL
            WHEN receipt_issue_date IS NULL THEN lc_expiry_date
            ELSE least(lc_expiry_date, deadline) END AS due_date,
       receipt_amount IS NOT NULL AS receipt_issued,
       billing_no, lc_no, lc_expiry_date, receipt_issue_date, invoice_issue_date, receipt_acceptance_date,
       coalesce(receipt_acceptance_date = invoice_issue_date, false) AS date_match,
       lc_delivery_date, invoice_currency, receipt_currency,
       coalesce(invoice_currency = receipt_currency, false) AS currency_match,
       invoice_amount, receipt_amount,
       coalesce(invoice_amount = receipt_amount, false) AS amount_match,
       invoice_no, receipt_invoice_no,
       coalesce(invoice_no = receipt_invoice_no, false) AS invoice_no_match,
       receipt_remarks,
       reg_lc_no IS NULL AS lc_missing,
       coalesce(isodow(receipt_issue_date) >= 6, false) AS receipt_on_weekend
FROM j
