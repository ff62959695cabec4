SELECT c.first_name || ' ' || c.last_name AS full_name, t.transaction_id,
       CAST(day(t.day) AS INTEGER) AS day
FROM transactions t JOIN customers c ON c.ssn = t.cust_ssn
WHERE regexp_matches(trim(c.cust_zip), '^[0-9]+$')
  AND try_cast(trim(c.cust_zip) AS DECIMAL(38, 0)) = 6103
  AND t.year_month = 202103
