, early AS (
  SELECT TRANSACTION_ID, any_value(CUST_SSN) AS ssn, any_value(BRANCH_CODE) AS branch FROM (
    SELECT DISTINCT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, YEAR, MONTH, DAY, TRANSACTION_TYPE, TRANSACTION_VALUE
    FROM raw_credit WHERE timezone('UTC', RECEIVED_AT) < TIMESTAMP '2021-07-01 00:00:00')
  GROUP BY TRANSACTION_ID HAVING count(*) = 1)
SELECT TRANSACTION_ID AS transaction_id, count(*) AS batch_rows
FROM raw_credit
WHERE timezone('UTC', RECEIVED_AT) >= TIMESTAMP '2021-07-01 00:00:00'
  AND TRANSACTION_ID IN (SELECT TRANSACTION_ID FROM early
                         WHERE (early.ssn IS NULL OR early.ssn IN (SELECT c.ssn FROM customers c))
                           AND (branch IS NULL OR branch IN (SELECT branch_code FROM branches)))
GROUP BY TRANSACTION_ID
