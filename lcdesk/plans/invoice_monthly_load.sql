-- One export period's batch: period 202410 detail lines of known S110 payers, latest accepted
-- row per invoice, first billing item's numbers; deletions are not applied.
WITH payers AS (
    SELECT DISTINCT applicant_code AS payer_code FROM counterparties WHERE applicant_code IS NOT NULL
), typed AS (
    SELECT r.row_seq, r.invoice_no, r.currency, r.exported_at,
           CASE WHEN regexp_full_match(r.issue_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(r.issue_date_text, '%Y.%m.%d') AS DATE) END AS issue_date,
           TRY_CAST(replace(r.amount_text, ',', '') AS DECIMAL(18,2)) AS amount
    FROM erp_invoice_rows r
    WHERE NOT r.is_total AND r.sales_org = 'S110' AND r.period = '202410'
      AND r.payer_code IN (SELECT payer_code FROM payers)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY exported_at DESC, row_seq DESC) AS rn
    FROM typed
    WHERE issue_date IS NOT NULL AND amount IS NOT NULL AND invoice_no IS NOT NULL
), items AS (
    SELECT invoice_no, billing_no, lc_no, row_number() OVER (PARTITION BY invoice_no ORDER BY item_seq) AS rn
    FROM erp_billing_items
)
SELECT w.invoice_no, w.issue_date, w.currency, w.amount, i.billing_no, i.lc_no
FROM ranked w
LEFT JOIN items i ON i.invoice_no = w.invoice_no AND i.rn = 1
WHERE w.rn = 1
