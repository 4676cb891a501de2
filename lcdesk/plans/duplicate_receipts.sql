-- needs: receipt_store
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY invoice_no) AS copies FROM receipt_store) WHERE copies > 1
