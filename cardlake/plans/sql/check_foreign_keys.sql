SELECT TRANSACTION_ID AS transaction_id, fk_column, fk_value, count(*) AS rows FROM (
  SELECT TRANSACTION_ID, 'CUST_SSN' AS fk_column, CUST_SSN AS fk_value FROM raw_credit
  WHERE CUST_SSN IS NOT NULL AND CUST_SSN NOT IN (SELECT ssn FROM customers)
  UNION ALL
  SELECT TRANSACTION_ID, 'BRANCH_CODE', BRANCH_CODE FROM raw_credit
  WHERE BRANCH_CODE IS NOT NULL AND BRANCH_CODE NOT IN (SELECT branch_code FROM branches))
GROUP BY 1, 2, 3
