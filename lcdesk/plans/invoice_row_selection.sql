-- Period 202410 detail lines of sales organisation S110 for payers known to the buyer master.
SELECT row_seq, payer_code, invoice_no, issue_date_text, currency, amount_text, exported_at
FROM erp_invoice_rows
WHERE period = '202410' AND sales_org = 'S110' AND NOT is_total
  AND payer_code IN (SELECT applicant_code FROM counterparties WHERE applicant_code IS NOT NULL)
