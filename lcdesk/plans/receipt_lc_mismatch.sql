-- needs: receipt_store
-- uses: invoice_store, latest_receipts
SELECT i.invoice_no, i.lc_no AS invoice_lc_no, r.doc_no AS receipt_doc_no, r.lc_no AS receipt_lc_no
FROM invoice_store i JOIN latest_receipts r ON r.invoice_no = i.invoice_no
WHERE NOT coalesce(i.lc_no = r.lc_no, false)
