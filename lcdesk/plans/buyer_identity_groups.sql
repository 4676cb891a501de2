-- needs: advice_store
-- uses: counterparty_store, registered_lc_store
-- Connected components of business numbers, applicant codes and sender ids.
WITH RECURSIVE e AS (
    SELECT 'BIZ:' || biz_no AS a, 'APP:' || applicant_code AS b FROM counterparty_store WHERE applicant_code IS NOT NULL
    UNION
    SELECT 'APP:' || applicant_code, 'SND:' || sender_id FROM sender_map
    UNION
    SELECT 'BIZ:' || a.applicant_biz_no, 'APP:' || r.applicant_code
    FROM advice_store a JOIN registered_lc_store r ON r.lc_no = a.lc_no
    WHERE r.applicant_code IS NOT NULL AND r.applicant_code <> ''
), both_ways AS (
    SELECT a, b FROM e UNION SELECT b, a FROM e
), reach(start_node, node) AS (
    SELECT a, a FROM both_ways
    UNION
    SELECT r.start_node, w.b FROM reach r JOIN both_ways w ON w.a = r.node
), groups AS (
    SELECT node, min(start_node) AS group_id FROM reach GROUP BY node
)
SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
