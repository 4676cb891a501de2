-- needs: receipt_store
-- The receipt with the greatest document number per invoice number.
SELECT doc_no, lc_no, invoice_no, issue_date, acceptance_date, amount, currency, remarks FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY doc_no DESC) AS rn FROM receipt_store
) WHERE rn = 1
