SELECT transaction_id, cust_cc_no, timeid, cust_ssn, branch_code, transaction_type,
       transaction_value, received_at, year_month
FROM transactions
