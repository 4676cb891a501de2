-- uses: invoice_store
-- The rows a snapshot of the invoice table holds.
SELECT * FROM invoice_store
