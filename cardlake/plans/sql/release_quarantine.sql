, early AS (
  SELECT *, rank() OVER (PARTITION BY SSN ORDER BY inst DESC) AS early_rank
  FROM cu_k WHERE inst < TIMESTAMP '2020-07-01 00:00:00'),
early_customers AS (
  SELECT SSN FROM (SELECT DISTINCT * FROM early WHERE early_rank = 1) GROUP BY SSN HAVING count(*) = 1)
SELECT transaction_id, cust_cc_no, timeid, cust_ssn, branch_code, transaction_type, transaction_value, received_at, year_month
FROM transactions
WHERE cust_ssn IS NOT NULL AND cust_ssn NOT IN (SELECT SSN FROM early_customers)
