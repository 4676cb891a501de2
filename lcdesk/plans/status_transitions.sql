-- needs: receipt_store
-- uses: invoice_store, registered_lc_store, negotiation_store
-- Invoices whose status differs between the report dates 2024-09-30 and 2024-10-31.
WITH rc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY doc_no DESC) AS rn FROM receipt_store
    ) WHERE rn = 1
), j AS (
    SELECT i.invoice_no, r.invoice_no AS rinv, r.issue_date AS rdate, l.expiry_date AS exp, n.negotiation_date AS neg,
           r.issue_date + CAST(7 - greatest(isodow(r.issue_date) - 5, 0) AS INTEGER) AS deadline
    FROM invoice_store i
    LEFT JOIN rc r ON r.invoice_no = i.invoice_no
    LEFT JOIN registered_lc_store l ON l.lc_no = i.lc_no
    LEFT JOIN negotiation_store n ON n.billing_no = i.billing_no
), s AS (
    SELECT invoice_no,
        CASE WHEN neg IS NOT NULL THEN 'NEGOTIATED' WHEN exp IS NULL OR exp < DATE '2024-09-30' THEN 'LC_EXPIRED'
             WHEN rinv IS NULL THEN 'RECEIPT_MISSING' WHEN rdate > DATE '2024-09-30' THEN 'RECEIPT_FUTURE_DATED'
             WHEN rdate IS NULL OR deadline <= DATE '2024-09-30' THEN 'RECEIPT_STALE'
             ELSE 'NEGOTIATE_BY_DUE_DATE' END AS status_before,
        CASE WHEN neg IS NOT NULL THEN 'NEGOTIATED' WHEN exp IS NULL OR exp < DATE '2024-10-31' THEN 'LC_EXPIRED'
             WHEN rinv IS NULL THEN 'RECEIPT_MISSING' WHEN rdate > DATE '2024-10-31' THEN 'RECEIPT_FUTURE_DATED'
             WHEN rdate IS NULL OR deadline <= DATE '2024-10-31' THEN 'RECEIPT_STALE'
             ELSE 'NEGOTIATE_BY_DUE_DATE' END AS status_after
    FROM j
)
SELECT * FROM s WHERE status_before <> status_after
