-- needs: receipt_store
-- uses: invoice_reconciliation
-- The status of every invoice on every day around its dates, then the first and last day of each status.
-- A run that reaches the edge of those days has no beginning or end.
WITH days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d, lo, hi
    FROM (SELECT least(min(receipt_issue_date), min(lc_expiry_date)) - 3 AS lo,
                 greatest(max(receipt_issue_date), max(lc_expiry_date)) + 12 AS hi FROM invoice_reconciliation)
), daily AS (
    SELECT invoice_no, due_date, d, lo, hi,
           CASE WHEN negotiation_date IS NOT NULL THEN 'NEGOTIATED'
                WHEN lc_expiry_date IS NULL OR lc_expiry_date < d THEN 'LC_EXPIRED'
                WHEN receipt_invoice_no IS NULL THEN 'RECEIPT_MISSING'
                WHEN receipt_issue_date > d THEN 'RECEIPT_FUTURE_DATED'
                WHEN receipt_issue_date IS NULL
                  OR receipt_issue_date + CAST(7 - greatest(isodow(receipt_issue_date) - 5, 0) AS INTEGER) <= d THEN 'RECEIPT_STALE'
                ELSE 'NEGOTIATE_BY_DUE_DATE' END AS status
    FROM invoice_reconciliation, days
)
SELECT invoice_no, status, CASE WHEN min(d) > min(lo) THEN min(d) END AS valid_from,
       CASE WHEN max(d) < max(hi) THEN max(d) END AS valid_to, due_date
FROM daily GROUP BY invoice_no, status, due_date
