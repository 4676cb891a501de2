-- Per sender id of normal KR10 receipts that maps to no known payer: messages and date span.
WITH senders AS (
    SELECT DISTINCT sender_id FROM sender_map
    WHERE applicant_code IN (SELECT applicant_code FROM counterparties WHERE applicant_code IS NOT NULL)
)
SELECT sender_id, count(DISTINCT message_seq) AS messages, min(message_date) AS first_date,
       max(message_date) AS last_date
FROM edi_messages
WHERE company = 'KR10' AND msg_type = 'LOCRCT' AND state = 'NORMAL'
  AND sender_id NOT IN (SELECT sender_id FROM senders)
GROUP BY sender_id
