-- Distinct messages and delivered rows per company, type and state.
SELECT company, msg_type, state, count(DISTINCT message_seq) AS messages, count(*) AS row_count
FROM edi_messages GROUP BY ALL
