-- needs: receipt_store
-- uses: invoice_reconciliation
SELECT strftime(negotiation_date, '%Y-%m') AS negotiation_month, receipt_currency, count(*) AS invoices,
       CAST(coalesce(sum(receipt_amount), 0) AS DECIMAL(18,2)) AS receipt_amount_total,
       CAST(sum(invoice_amount) AS DECIMAL(18,2)) AS invoice_amount_total
FROM invoice_reconciliation WHERE status = 'NEGOTIATED' GROUP BY ALL
