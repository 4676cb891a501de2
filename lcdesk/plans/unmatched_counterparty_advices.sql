-- needs: advice_store
-- uses: counterparty_store
SELECT applicant_biz_no, arg_max(applicant_name, doc_no) AS applicant_name, count(*) AS advices,
       count(DISTINCT lc_no) AS lcs
FROM advice_store a
WHERE NOT EXISTS (SELECT 1 FROM counterparty_store c WHERE c.biz_no = a.applicant_biz_no)
GROUP BY applicant_biz_no
