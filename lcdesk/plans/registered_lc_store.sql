-- The registered L/C table: latest extraction per L/C number, amounts and dates typed.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lc_no ORDER BY extracted_at DESC) AS rn FROM erp_lcs
)
SELECT lc_no, currency,
       TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2)) AS amount,
       TRY_CAST(replace(balance_text, ',', '') AS DECIMAL(18,2)) AS erp_balance,
       applicant_code, payment_code, payment_text, incoterms,
       CASE WHEN regexp_full_match(open_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(open_date_text, '%Y.%m.%d') AS DATE) END AS open_date,
       CASE WHEN regexp_full_match(delivery_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(delivery_date_text, '%Y.%m.%d') AS DATE) END AS delivery_date,
       CASE WHEN regexp_full_match(expiry_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(expiry_date_text, '%Y.%m.%d') AS DATE) END AS expiry_date,
       coalesce(partial_checked = 'True', false) AS partial_prohibited
FROM ranked WHERE rn = 1
