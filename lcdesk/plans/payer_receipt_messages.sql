-- Receipt messages from sender ids mapped from an applicant code some counterparty carries.
WITH senders AS (
    SELECT sender_id, min(applicant_code) AS applicant_code FROM sender_map
    WHERE applicant_code IN (SELECT applicant_code FROM counterparties WHERE applicant_code IS NOT NULL)
    GROUP BY sender_id
)
SELECT DISTINCT m.message_seq, m.sender_id, s.applicant_code
FROM edi_messages m JOIN senders s ON s.sender_id = m.sender_id
WHERE m.company = 'KR10' AND m.msg_type = 'LOCRCT' AND m.state = 'NORMAL'
