SELECT transaction_id, transaction_type, transaction_value, timeid FROM transactions
WHERE cust_cc_no = '4999000000000001' AND timeid BETWEEN '20200601' AND '20210331'
