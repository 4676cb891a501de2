-- Distinct messages and delivered rows per sender, inbox date and type.
SELECT sender_id, message_date, msg_type, count(DISTINCT message_seq) AS messages, count(*) AS row_count
FROM edi_messages GROUP BY ALL
