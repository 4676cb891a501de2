-- uses: invoice_store
-- Invoices with no billing number, or no or an empty L/C number.
SELECT * FROM invoice_store WHERE billing_no IS NULL OR lc_no IS NULL OR lc_no = ''
