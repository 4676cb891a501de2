-- Payer subtotal lines whose amount differs from the sum of the run's detail lines.
WITH details AS (
    SELECT exported_at, period, sales_org, payer_code, currency,
           coalesce(sum(TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2))), 0) AS detail_sum,
           count(*) AS detail_rows
    FROM erp_invoice_rows WHERE NOT is_total
    GROUP BY ALL
), subtotals AS (
    SELECT exported_at, period, sales_org, payer_code, currency,
           TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2)) AS subtotal
    FROM erp_invoice_rows WHERE is_total AND payer_code IS NOT NULL
)
SELECT s.exported_at, s.period, s.sales_org, s.payer_code, s.currency, s.subtotal,
       CAST(coalesce(d.detail_sum, 0) AS DECIMAL(18,2)) AS detail_sum,
       coalesce(d.detail_rows, 0) AS detail_rows
FROM subtotals s
LEFT JOIN details d
  ON d.exported_at IS NOT DISTINCT FROM s.exported_at AND d.period IS NOT DISTINCT FROM s.period
 AND d.sales_org IS NOT DISTINCT FROM s.sales_org AND d.payer_code IS NOT DISTINCT FROM s.payer_code
 AND d.currency IS NOT DISTINCT FROM s.currency
WHERE s.subtotal IS NULL OR s.subtotal <> coalesce(d.detail_sum, 0)
