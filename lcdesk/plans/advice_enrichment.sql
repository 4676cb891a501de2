-- needs: advice_store
-- uses: counterparty_store
SELECT a.doc_no, a.lc_no, a.applicant_biz_no, c.biz_no IS NOT NULL AS counterparty_found,
       c.applicant_code, c.payment_code, c.incoterms, c.sales_rep, c.sales_rep_id
FROM advice_store a LEFT JOIN counterparty_store c ON c.biz_no = a.applicant_biz_no
