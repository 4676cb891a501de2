-- needs: advice_store
-- uses: registered_lc_store, counterparty_store, invoice_store
-- Advised L/Cs that are not registered: what their latest advice still lacks, and the invoices that wait.
WITH a AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lc_no ORDER BY notification_date DESC, doc_no DESC) AS rn FROM advice_store)
    WHERE rn = 1 AND lc_no NOT IN (SELECT lc_no FROM registered_lc_store)
), p AS (
    SELECT doc_no, arg_max(coalesce(length(pol) = 5 AND length(pod) = 5, false), (requested_at, request_seq)) AS ok FROM port_requests GROUP BY doc_no
), j AS (
    SELECT a.*, CASE WHEN p.doc_no IS NULL THEN 'MISSING' WHEN NOT p.ok THEN 'INVALID' END AS port_problem,
           CASE WHEN c.biz_no IS NULL THEN 'MISSING' WHEN c.applicant_code IS NULL THEN 'NO_CODE' END AS buyer_problem
    FROM a LEFT JOIN p ON p.doc_no = a.doc_no LEFT JOIN counterparty_store c ON c.biz_no = a.applicant_biz_no
)
SELECT lc_no, doc_no, applicant_name, expiry_date, port_problem, buyer_problem,
       port_problem IS NULL AND buyer_problem IS NULL AS ready,
       (SELECT count(*) FROM invoice_store i WHERE i.lc_no = j.lc_no) AS invoices
FROM j
