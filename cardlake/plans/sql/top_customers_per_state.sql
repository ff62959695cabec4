SELECT state, rank, ssn, total FROM (
  SELECT c.cust_state AS state, c.ssn, t.total,
         row_number() OVER (PARTITION BY c.cust_state ORDER BY t.total DESC NULLS LAST, c.ssn) AS rank
  FROM (SELECT cust_ssn, sum(transaction_value) AS total FROM transactions
        WHERE cust_ssn IS NOT NULL GROUP BY 1) t
  JOIN customers c ON c.ssn = t.cust_ssn WHERE c.cust_state IS NOT NULL)
WHERE rank <= 3
