-- needs: advice_store
-- The registered table as extracted before 2024-07-01, with the L/Cs notified in October 2024
-- added or replaced by their latest extraction.
WITH typed AS (
    SELECT lc_no, currency,
           TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2)) AS amount,
           TRY_CAST(replace(balance_text, ',', '') AS DECIMAL(18,2)) AS erp_balance,
           applicant_code, payment_code, payment_text, incoterms,
           CASE WHEN regexp_full_match(open_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(open_date_text, '%Y.%m.%d') AS DATE) END AS open_date,
           CASE WHEN regexp_full_match(delivery_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(delivery_date_text, '%Y.%m.%d') AS DATE) END AS delivery_date,
           CASE WHEN regexp_full_match(expiry_date_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}') THEN CAST(try_strptime(expiry_date_text, '%Y.%m.%d') AS DATE) END AS expiry_date,
           coalesce(partial_checked = 'True', false) AS partial_prohibited,
           extracted_at
    FROM erp_lcs
), target AS (
    SELECT * EXCLUDE (rn, extracted_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY lc_no ORDER BY extracted_at DESC) AS rn
        FROM typed WHERE extracted_at < TIMESTAMP '2024-07-01 00:00:00'
    ) WHERE rn = 1
), latest AS (
    SELECT * EXCLUDE (rn, extracted_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY lc_no ORDER BY extracted_at DESC) AS rn FROM typed
    ) WHERE rn = 1
), named AS (
    SELECT DISTINCT lc_no FROM advice_store
    WHERE notification_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
), fresh AS (
    SELECT * FROM latest WHERE lc_no IN (SELECT lc_no FROM named)
)
SELECT * FROM target WHERE lc_no NOT IN (SELECT lc_no FROM fresh)
UNION ALL
SELECT * FROM fresh
