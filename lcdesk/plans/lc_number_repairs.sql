-- needs: receipt_store, advice_store
-- uses: invoice_store, registered_lc_store
-- Invoices without a registered L/C, with every known L/C number that reads alike.
WITH known AS (
    SELECT lc_no, bool_or(r) AS registered FROM (
        SELECT lc_no, true AS r FROM registered_lc_store UNION ALL SELECT lc_no, false FROM advice_store
    ) GROUP BY lc_no
), named AS (
    SELECT i.invoice_no, i.lc_no, arg_max(r.lc_no, r.doc_no) AS receipt_lc_no
    FROM invoice_store i LEFT JOIN receipt_store r ON r.invoice_no = i.invoice_no
    WHERE i.lc_no IS NULL OR i.lc_no NOT IN (SELECT lc_no FROM registered_lc_store WHERE lc_no IS NOT NULL)
    GROUP BY i.invoice_no, i.lc_no
), found AS (
    SELECT n.invoice_no, k.lc_no, k.registered FROM named n, known k
    WHERE replace(k.lc_no, ' ', '') <> ''
      AND (upper(replace(k.lc_no, ' ', '')) = upper(replace(n.lc_no, ' ', ''))
        OR upper(replace(k.lc_no, ' ', '')) = upper(replace(n.receipt_lc_no, ' ', '')))
)
SELECT n.invoice_no, n.lc_no, n.receipt_lc_no, count(f.lc_no) AS candidates,
       CASE WHEN count(f.lc_no) = 1 THEN min(f.lc_no) END AS suggested_lc_no,
       CASE WHEN count(f.lc_no) = 0 THEN 'UNKNOWN' WHEN count(f.lc_no) > 1 THEN 'REVIEW'
            WHEN bool_or(f.registered) THEN 'CORRECT' ELSE 'REGISTER' END AS remedy
FROM named n LEFT JOIN found f ON f.invoice_no = n.invoice_no GROUP BY n.invoice_no, n.lc_no, n.receipt_lc_no
