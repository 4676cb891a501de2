-- needs: receipt_store
-- uses: invoice_reconciliation
-- Due dates and statuses with the fifth business day of the calendar as the receipt's deadline.
WITH days AS (
    SELECT s, CAST(unnest(generate_series(s + 1, s + 90, INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT DISTINCT receipt_issue_date AS s FROM invoice_reconciliation WHERE receipt_issue_date IS NOT NULL)
), deadlines AS (
    SELECT s, list_sort(list(d))[5] AS deadline FROM days LEFT JOIN business_calendar c ON c.date = d
    WHERE coalesce(c.is_business_day, isodow(d) <= 5) GROUP BY s
)
SELECT invoice_no, lc_expiry_date, receipt_issue_date, deadline,
       CASE WHEN lc_expiry_date IS NULL THEN NULL WHEN receipt_issue_date IS NULL THEN lc_expiry_date
            ELSE least(lc_expiry_date, deadline) END AS due_date,
       CASE WHEN status IN ('RECEIPT_STALE', 'NEGOTIATE_BY_DUE_DATE') AND receipt_issue_date IS NOT NULL
            THEN CASE WHEN deadline <= DATE '2024-10-31' THEN 'RECEIPT_STALE' ELSE 'NEGOTIATE_BY_DUE_DATE' END
            ELSE status END AS status,
       due_date AS weekday_due_date, status AS weekday_status
FROM invoice_reconciliation LEFT JOIN deadlines ON s = receipt_issue_date
