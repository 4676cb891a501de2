-- needs: receipt_store
-- uses: invoice_store
SELECT * FROM receipt_store r
WHERE NOT EXISTS (SELECT 1 FROM invoice_store i WHERE i.invoice_no = r.invoice_no AND r.invoice_no <> '')
