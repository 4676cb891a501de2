-- Negotiation date per billing number: entries and deletions replayed in time order;
-- a deletion at the same time as an entry comes after it.
WITH ev AS (
    SELECT billing_no, coalesce(negotiation_date, CAST(entered_at AS DATE)) AS negotiation_date,
           entered_at AS event_at, 0 AS kind, entry_seq AS seq
    FROM negotiation_entries
    UNION ALL
    SELECT doc_key, NULL, requested_at, 1, deletion_seq
    FROM doc_deletions WHERE upper(doc_kind) = 'NEGOTIATION'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY billing_no ORDER BY event_at DESC, kind DESC, seq DESC) AS rn
    FROM ev WHERE billing_no IS NOT NULL
)
SELECT billing_no, negotiation_date FROM ranked WHERE rn = 1 AND kind = 0
