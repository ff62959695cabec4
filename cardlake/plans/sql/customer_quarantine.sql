SELECT r.SSN, r.FIRST_NAME, r.MIDDLE_NAME, r.LAST_NAME, r.CREDIT_CARD_NO, r.STREET_NAME, r.APT_NO,
       r.CUST_CITY, r.CUST_STATE, r.CUST_COUNTRY, r.CUST_ZIP, r.CUST_PHONE, r.CUST_EMAIL, r.LAST_UPDATED,
       CASE WHEN r.SSN IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason
FROM raw_customer r
WHERE r.SSN IS NULL OR r.SSN IN (SELECT SSN FROM cu_v WHERE nv > 1)
