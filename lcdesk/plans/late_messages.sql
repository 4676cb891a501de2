-- Distinct messages received five or more days after their inbox date.
SELECT DISTINCT message_seq, msg_type, sender_id, message_date, received_at,
       CAST(CAST(received_at AS DATE) - message_date AS INTEGER) AS days_late
FROM edi_messages
WHERE CAST(received_at AS DATE) - message_date >= 5
