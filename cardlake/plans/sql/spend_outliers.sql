SELECT t.transaction_id, t.cust_ssn, CAST(t.transaction_value AS DOUBLE) AS transaction_value, s.mean, s.stddev
FROM transactions t JOIN (
  SELECT cust_ssn, avg(CAST(transaction_value AS DOUBLE)) AS mean,
         stddev_samp(CAST(transaction_value AS DOUBLE)) AS stddev
  FROM transactions WHERE cust_ssn IS NOT NULL AND transaction_value IS NOT NULL
  GROUP BY cust_ssn HAVING count(*) >= 10) s ON s.cust_ssn = t.cust_ssn
WHERE CAST(t.transaction_value AS DOUBLE) > s.mean + 3 * s.stddev
