-- needs: receipt_store, advice_store
-- uses: invoice_reconciliation, lc_balances
-- Billings that are not negotiated yet. Those that only the balance can hold back are served one by one.
WITH RECURSIVE pairs AS (
    SELECT billing_no, lc_no, count(*) AS invoices, min(due_date) AS due_date, coalesce(sum(receipt_amount), 0) AS receipt_amount,
           bool_and(status = 'NEGOTIATE_BY_DUE_DATE') AS timely, bool_and(date_match AND currency_match AND amount_match AND invoice_no_match) AS agrees
    FROM invoice_reconciliation WHERE billing_no IS NOT NULL AND status <> 'NEGOTIATED' GROUP BY billing_no, lc_no
), queue AS (
    SELECT p.*, b.outstanding_amount, row_number() OVER (PARTITION BY p.lc_no ORDER BY p.due_date, billing_no) AS n
    FROM pairs p JOIN lc_balances b ON b.lc_no = p.lc_no WHERE timely AND agrees
), served AS (
    SELECT lc_no, CAST(0 AS BIGINT) AS n, CAST(NULL AS VARCHAR) AS billing_no, false AS fits, max(outstanding_amount) AS left_over FROM queue GROUP BY lc_no
    UNION ALL
    SELECT q.lc_no, q.n, q.billing_no, coalesce(s.left_over >= q.receipt_amount, false),
           CAST(CASE WHEN s.left_over >= q.receipt_amount THEN s.left_over - q.receipt_amount ELSE s.left_over END AS DECIMAL(18, 2))
    FROM served s JOIN queue q ON q.lc_no = s.lc_no AND q.n = s.n + 1
)
SELECT p.billing_no, p.lc_no, p.invoices, p.due_date, CAST(p.receipt_amount AS DECIMAL(18, 2)) AS receipt_amount, b.outstanding_amount,
       CASE WHEN NOT timely THEN 'STATUS' WHEN NOT agrees THEN 'MISMATCH' WHEN NOT s.fits THEN 'BALANCE' END AS blocker,
       (SELECT arg_max(required_documents, (notification_date, doc_no)) FROM advice_store a WHERE a.lc_no = p.lc_no) AS required_documents
FROM pairs p LEFT JOIN lc_balances b ON b.lc_no = p.lc_no LEFT JOIN served s ON s.lc_no = p.lc_no AND s.billing_no = p.billing_no
