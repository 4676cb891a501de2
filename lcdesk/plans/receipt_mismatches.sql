-- needs: receipt_store
-- uses: invoice_reconciliation
SELECT invoice_no, status, receipt_issue_date, date_match, currency_match, amount_match, invoice_no_match,
       CAST(receipt_amount - invoice_amount AS DECIMAL(18,2)) AS amount_difference
FROM invoice_reconciliation
WHERE receipt_issued AND NOT (date_match AND currency_match AND amount_match AND invoice_no_match)
