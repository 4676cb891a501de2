-- needs: receipt_store
-- uses: lc_balances
SELECT CASE WHEN expiry_date IS NULL THEN 'NO_EXPIRY'
            WHEN expiry_date < DATE '2024-10-31' THEN 'EXPIRED'
            WHEN expiry_date - DATE '2024-10-31' <= 30 THEN 'DAYS_0_30'
            WHEN expiry_date - DATE '2024-10-31' <= 90 THEN 'DAYS_31_90'
            ELSE 'DAYS_91_PLUS' END AS bucket,
       currency, count(*) AS lcs, CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_total
FROM lc_balances WHERE outstanding_amount > 0 GROUP BY ALL
