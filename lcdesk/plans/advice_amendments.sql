-- needs: advice_store
SELECT lc_no, count(*) AS advices,
       arg_max(doc_no, (notification_date, doc_no)) AS latest_doc_no,
       arg_max(open_sequence, (notification_date, doc_no)) AS latest_open_sequence,
       arg_max(amount, (notification_date, doc_no)) AS latest_amount,
       arg_max(expiry_date, (notification_date, doc_no)) AS latest_expiry_date,
       arg_min(amount, (notification_date, doc_no)) AS first_amount
FROM advice_store GROUP BY lc_no HAVING count(*) >= 2
