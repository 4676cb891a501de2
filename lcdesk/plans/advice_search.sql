-- needs: advice_store
SELECT doc_no, issuing_bank_code, issuing_bank, lc_no, applicant_name, applicant_ceo, applicant_biz_no,
       beneficiary, open_date, notification_date, delivery_date, expiry_date, presentation_period,
       replace(partial_code, '9', '허용') AS partial_code, goods_description, open_sequence, amount, currency,
       required_documents, remarks
FROM advice_store WHERE regexp_matches(lc_no, '^L\d{3}2409')
