-- needs: advice_store
SELECT * FROM advice_store WHERE regexp_matches(doc_no, '^LA\d{2}2410') ORDER BY doc_no LIMIT 1
