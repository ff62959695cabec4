SELECT category, sum(transaction_value) AS amount FROM transactions
WHERE cust_cc_no = '4999000000000001' AND year_month = 202103 GROUP BY category
