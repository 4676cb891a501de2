-- needs: receipt_store
SELECT *, row_number() OVER (ORDER BY doc_no) AS sort_rank
FROM receipt_store WHERE regexp_matches(lc_no, '2410')
