-- uses: invoice_store, negotiation_store
-- Negotiations whose billing number belongs to no invoice.
SELECT n.billing_no, n.negotiation_date FROM negotiation_store n
WHERE NOT EXISTS (SELECT 1 FROM invoice_store i WHERE i.billing_no = n.billing_no)
