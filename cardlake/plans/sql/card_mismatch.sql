SELECT t.transaction_id, t.cust_ssn, t.cust_cc_no, c.credit_card_no AS customer_card
FROM transactions t JOIN customers c ON c.ssn = t.cust_ssn
WHERE t.cust_cc_no IS DISTINCT FROM c.credit_card_no
