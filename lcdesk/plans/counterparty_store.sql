-- The buyer master after whole-row edits and deletions replayed in time order.
WITH ev AS (
    SELECT biz_no, name, applicant_code, payment_code, incoterms, sales_rep, sales_rep_id,
           0 AS phase, NULL::TIMESTAMP AS event_at, 0 AS kind, 0::BIGINT AS seq
    FROM counterparties
    UNION ALL
    SELECT biz_no, name, applicant_code, payment_code, incoterms, sales_rep, sales_rep_id,
           1, edited_at, 0, edit_seq
    FROM counterparty_edits
    UNION ALL
    SELECT doc_key, NULL, NULL, NULL, NULL, NULL, NULL, 1, requested_at, 1, deletion_seq
    FROM doc_deletions WHERE upper(doc_kind) = 'COUNTERPARTY'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY biz_no ORDER BY phase DESC, event_at DESC NULLS LAST, kind DESC, seq DESC) AS rn
    FROM ev WHERE biz_no IS NOT NULL
)
SELECT biz_no, name, applicant_code, payment_code, incoterms, sales_rep, sales_rep_id
FROM ranked WHERE rn = 1 AND kind = 0
