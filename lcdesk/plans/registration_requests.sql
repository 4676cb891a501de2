-- needs: advice_store
-- uses: counterparty_store
-- Registration records of advices whose latest port request has a valid first pair.
WITH req AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_no ORDER BY requested_at DESC, request_seq DESC) AS rn
        FROM port_requests
    ) WHERE rn = 1 AND coalesce(length(pol) = 5 AND length(pod) = 5, false)
)
SELECT a.doc_no, a.lc_no, c.applicant_code,
       substr(r.pol, 1, 2) AS pol_country, substr(r.pol, 3, 3) AS pol_port,
       substr(r.pod, 1, 2) AS pod_country, substr(r.pod, 3, 3) AS pod_port,
       CASE WHEN two THEN substr(r.pol2, 1, 2) END AS pol2_country,
       CASE WHEN two THEN substr(r.pol2, 3, 3) END AS pol2_port,
       CASE WHEN two THEN substr(r.pod2, 1, 2) END AS pod2_country,
       CASE WHEN two THEN substr(r.pod2, 3, 3) END AS pod2_port,
       c.sales_rep, c.sales_rep_id, a.currency, a.amount,
       coalesce(r.override_payment_code, c.payment_code) AS payment_code,
       coalesce(r.override_incoterms, c.incoterms) AS incoterms,
       strftime(a.open_date, '%Y.%m.%d') AS open_date_text,
       strftime(a.delivery_date, '%Y.%m.%d') AS delivery_date_text,
       strftime(a.expiry_date, '%Y.%m.%d') AS expiry_date_text,
       a.partial_code IS DISTINCT FROM '9' AS partial_prohibited,
       c.name AS notify_party, c.name AS consignee
FROM (SELECT *, coalesce(length(pol2) = 5 AND length(pod2) = 5, false) AS two FROM req) r
JOIN advice_store a ON a.doc_no = r.doc_no
LEFT JOIN counterparty_store c ON c.biz_no = a.applicant_biz_no
