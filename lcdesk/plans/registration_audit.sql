-- needs: advice_store
-- uses: registered_lc_store
-- Registered L/Cs that differ from their latest advice in any of six values.
WITH a AS (
    SELECT *, partial_code IS DISTINCT FROM '9' AS prohibited,
           row_number() OVER (PARTITION BY lc_no ORDER BY notification_date DESC, doc_no DESC) AS rn
    FROM advice_store
)
SELECT r.lc_no, a.doc_no AS advice_doc_no, a.currency AS advised_currency, r.currency AS registered_currency,
       a.amount AS advised_amount, r.amount AS registered_amount,
       a.open_date AS advised_open_date, r.open_date AS registered_open_date,
       a.delivery_date AS advised_delivery_date, r.delivery_date AS registered_delivery_date,
       a.expiry_date AS advised_expiry_date, r.expiry_date AS registered_expiry_date,
       a.prohibited AS advised_partial_prohibited, r.partial_prohibited AS registered_partial_prohibited
FROM a JOIN registered_lc_store r ON r.lc_no = a.lc_no
WHERE a.rn = 1 AND (a.currency IS DISTINCT FROM r.currency OR a.amount IS DISTINCT FROM r.amount
    OR a.open_date IS DISTINCT FROM r.open_date OR a.delivery_date IS DISTINCT FROM r.delivery_date
    OR a.expiry_date IS DISTINCT FROM r.expiry_date OR a.prohibited IS DISTINCT FROM r.partial_prohibited)
