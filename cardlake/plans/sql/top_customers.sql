SELECT t.cust_ssn, c.first_name, c.last_name, t.total,
       c.first_name || ' ' || c.last_name AS customer
FROM (SELECT cust_ssn, sum(transaction_value) AS total FROM transactions GROUP BY cust_ssn
      ORDER BY total DESC NULLS LAST, cust_ssn ASC NULLS LAST LIMIT 10) t
LEFT JOIN customers c ON c.ssn = t.cust_ssn
