SELECT TRANSACTION_ID AS transaction_id, count(*) AS rows,
       count(DISTINCT (CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, YEAR, MONTH, DAY, TRANSACTION_TYPE, TRANSACTION_VALUE)) AS versions,
       CASE WHEN count(DISTINCT (CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, YEAR, MONTH, DAY, TRANSACTION_TYPE, TRANSACTION_VALUE)) = 1
            THEN 'redelivery' ELSE 'conflict' END AS kind,
       timezone('UTC', min(RECEIVED_AT)) AS first_received, timezone('UTC', max(RECEIVED_AT)) AS last_received
FROM raw_credit GROUP BY TRANSACTION_ID HAVING count(*) >= 2
