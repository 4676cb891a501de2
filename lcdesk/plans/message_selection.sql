-- Distinct normal LOCRCT messages of KR10 dated in October 2024.
SELECT DISTINCT message_seq, sender_id, message_date, received_at
FROM edi_messages
WHERE company = 'KR10' AND msg_type = 'LOCRCT' AND state = 'NORMAL'
  AND message_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
