-- Billing and L/C number of each invoice's lowest item_seq.
SELECT invoice_no, billing_no, lc_no FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY item_seq) AS rn FROM erp_billing_items
) WHERE rn = 1
