-- Messages delivered more than once.
SELECT message_seq, any_value(msg_type) AS msg_type, any_value(sender_id) AS sender_id, count(*) AS copies
FROM edi_messages GROUP BY message_seq HAVING count(*) >= 2
