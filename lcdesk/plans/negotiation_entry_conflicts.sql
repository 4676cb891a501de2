-- Billing numbers entered with at least two distinct effective dates.
SELECT billing_no, count(*) AS entries,
       min(coalesce(negotiation_date, CAST(entered_at AS DATE))) AS first_date,
       max(coalesce(negotiation_date, CAST(entered_at AS DATE))) AS last_date
FROM negotiation_entries
GROUP BY billing_no
HAVING count(DISTINCT coalesce(negotiation_date, CAST(entered_at AS DATE))) >= 2
