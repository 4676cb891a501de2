-- needs: advice_store
SELECT DISTINCT a.lc_no, EXISTS (SELECT 1 FROM erp_lcs e WHERE e.lc_no = a.lc_no) AS in_erp FROM advice_store a
