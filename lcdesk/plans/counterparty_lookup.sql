-- uses: counterparty_store
-- The counterparty with the smallest business number starting with 9.
SELECT * FROM counterparty_store WHERE regexp_matches(biz_no, '^9') ORDER BY biz_no LIMIT 1
