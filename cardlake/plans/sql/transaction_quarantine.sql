SELECT r.TRANSACTION_ID, r.CREDIT_CARD_NO, r.CUST_SSN, r.BRANCH_CODE, r.YEAR, r.MONTH, r.DAY,
       r.TRANSACTION_TYPE, r.TRANSACTION_VALUE, r.RECEIVED_AT,
       CASE WHEN v.nv > 1 THEN 'conflicting_key'
            WHEN r.CUST_SSN IS NOT NULL AND r.CUST_SSN NOT IN (SELECT ssn FROM customers) THEN 'orphan_customer'
            ELSE 'orphan_branch' END AS reason
FROM raw_credit r JOIN cr_v v ON v.TRANSACTION_ID = r.TRANSACTION_ID
WHERE r.TRANSACTION_ID NOT IN (SELECT transaction_id FROM transactions)
