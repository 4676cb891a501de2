-- needs: advice_store
-- uses: registered_lc_store
SELECT DISTINCT lc_no FROM advice_store a
WHERE NOT EXISTS (SELECT 1 FROM registered_lc_store r WHERE r.lc_no = a.lc_no)
