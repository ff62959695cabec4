-- The four warehouse tables derived from the raw views, in DuckDB SQL.
-- Included ahead of every reference query as common table expressions.
br_k AS (
  SELECT *, timezone('UTC', try_cast(LAST_UPDATED AS TIMESTAMPTZ)) AS inst
  FROM raw_branch WHERE BRANCH_CODE IS NOT NULL),
br_r AS (
  SELECT *, rank() OVER (PARTITION BY BRANCH_CODE ORDER BY inst DESC NULLS LAST) AS rk FROM br_k),
br_v AS (
  SELECT BRANCH_CODE, count(*) AS nv FROM (
    SELECT DISTINCT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
           BRANCH_ZIP, BRANCH_PHONE, LAST_UPDATED FROM br_r WHERE rk = 1) GROUP BY BRANCH_CODE),
branch_rows AS (
  SELECT DISTINCT r.BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
         BRANCH_ZIP, BRANCH_PHONE, LAST_UPDATED, inst
  FROM br_r r JOIN br_v v ON r.BRANCH_CODE = v.BRANCH_CODE WHERE rk = 1 AND nv = 1),
branches AS (
  SELECT CAST(BRANCH_CODE AS INTEGER) AS branch_code, BRANCH_NAME AS branch_name,
         BRANCH_STREET AS branch_street, BRANCH_CITY AS branch_city, BRANCH_STATE AS branch_state,
         CASE WHEN BRANCH_ZIP IS NULL OR length(CAST(BRANCH_ZIP AS VARCHAR)) <> 5 THEN '99999'
              ELSE CAST(BRANCH_ZIP AS VARCHAR) END AS branch_zip,
         '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-'
             || substr(BRANCH_PHONE, 7, 4) AS branch_phone,
         inst AS last_updated, BRANCH_ZIP AS raw_zip
  FROM branch_rows),
cu_k AS (
  SELECT *, timezone('UTC', try_cast(LAST_UPDATED AS TIMESTAMPTZ)) AS inst
  FROM raw_customer WHERE SSN IS NOT NULL),
cu_r AS (
  SELECT *, rank() OVER (PARTITION BY SSN ORDER BY inst DESC NULLS LAST) AS rk FROM cu_k),
cu_v AS (
  SELECT SSN, count(*) AS nv FROM (
    SELECT DISTINCT SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, STREET_NAME, APT_NO,
           CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED
    FROM cu_r WHERE rk = 1) GROUP BY SSN),
customer_rows AS (
  SELECT DISTINCT r.SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, STREET_NAME, APT_NO,
         CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED, inst
  FROM cu_r r JOIN cu_v v ON r.SSN = v.SSN WHERE rk = 1 AND nv = 1),
customers AS (
  SELECT CAST(SSN AS INTEGER) AS ssn,
         array_to_string(list_transform(string_split(lower(trim(FIRST_NAME)), ' '),
                                        lambda w: upper(w[1]) || w[2:]), ' ') AS first_name,
         lower(trim(MIDDLE_NAME)) AS middle_name,
         array_to_string(list_transform(string_split(lower(trim(LAST_NAME)), ' '),
                                        lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         CREDIT_CARD_NO AS credit_card_no,
         concat_ws(', ', trim(STREET_NAME), trim(APT_NO)) AS full_street_address,
         CUST_CITY AS cust_city, CUST_STATE AS cust_state, CUST_COUNTRY AS cust_country,
         CUST_ZIP AS cust_zip,
         '(' || substr(lpad(CAST(CUST_PHONE AS VARCHAR), 10, 'X'), 1, 3) || ')'
             || substr(lpad(CAST(CUST_PHONE AS VARCHAR), 10, 'X'), 4, 3) || '-'
             || substr(lpad(CAST(CUST_PHONE AS VARCHAR), 10, 'X'), 7, 4) AS cust_phone,
         CUST_EMAIL AS cust_email, inst AS last_updated
  FROM customer_rows),
cr_v AS (
  SELECT TRANSACTION_ID, count(*) AS nv FROM (
    SELECT DISTINCT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, YEAR, MONTH, DAY,
           TRANSACTION_TYPE, TRANSACTION_VALUE FROM raw_credit) GROUP BY TRANSACTION_ID),
cr_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT) AS rn
    FROM raw_credit) WHERE rn = 1),
cr_ok AS (
  SELECT f.* FROM cr_first f JOIN cr_v v ON f.TRANSACTION_ID = v.TRANSACTION_ID
  WHERE nv = 1
    AND (CUST_SSN IS NULL OR CUST_SSN IN (SELECT ssn FROM customers))
    AND (BRANCH_CODE IS NULL OR BRANCH_CODE IN (SELECT branch_code FROM branches))),
cr_keyed AS (
  SELECT *, lpad(CAST(YEAR AS VARCHAR), 4, '0') || lpad(CAST(MONTH AS VARCHAR), 2, '0')
            || lpad(CAST(DAY AS VARCHAR), 2, '0') AS tid
  FROM cr_ok),
transactions AS (
  SELECT CAST(TRANSACTION_ID AS BIGINT) AS transaction_id, CREDIT_CARD_NO AS cust_cc_no,
         tid AS timeid, CAST(CUST_SSN AS INTEGER) AS cust_ssn,
         CAST(BRANCH_CODE AS INTEGER) AS branch_code, TRANSACTION_TYPE AS transaction_type,
         CAST(TRANSACTION_VALUE AS DECIMAL(10, 2)) AS transaction_value,
         timezone('UTC', RECEIVED_AT) AS received_at,
         CASE WHEN try_strptime(tid, '%Y%m%d') IS NOT NULL
              THEN CAST(YEAR * 100 + MONTH AS INTEGER) END AS year_month,
         CAST(try_strptime(tid, '%Y%m%d') AS DATE) AS day,
         upper(substr(trim(TRANSACTION_TYPE), 1, 1)) || lower(substr(trim(TRANSACTION_TYPE), 2))
             AS category
  FROM cr_keyed),
lf_pages AS (
  SELECT fetch_id, body FROM loan_feed
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
             THEN json_array_length(body) = len(list_filter(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
             ELSE false END),
lf_objs AS (SELECT fetch_id, unnest(CAST(body AS JSON[])) AS o FROM lf_pages),
lf_fields AS (
  SELECT fetch_id,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'application_id' LIMIT 1) AS application_id,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'application_status' LIMIT 1) AS application_status,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'credit_history' LIMIT 1) AS credit_history,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'dependents' LIMIT 1) AS dependents,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'education' LIMIT 1) AS education,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'gender' LIMIT 1) AS gender,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'income' LIMIT 1) AS income,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'married' LIMIT 1) AS married,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'property_area' LIMIT 1) AS property_area,
         (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k) WHERE lower(k) = 'self_employed' LIMIT 1) AS self_employed
  FROM lf_objs),
lf_v AS (
  SELECT application_id, count(*) AS nv FROM (SELECT DISTINCT application_id, application_status, credit_history, dependents, education, gender, income, married, property_area, self_employed FROM lf_fields
                                               WHERE application_id IS NOT NULL) GROUP BY 1),
loans AS (
  SELECT DISTINCT f.application_id, application_status,
         CASE WHEN regexp_matches(credit_history, '^[0-9]+$') THEN try_cast(credit_history AS INTEGER) END AS credit_history,
         dependents, education, gender, income, married, property_area, self_employed
  FROM lf_fields f JOIN lf_v v ON v.application_id = f.application_id WHERE nv = 1)
,
edit_early AS (
  SELECT edit_id, ssn, column_name, edited_at, trim(new_value) AS v,
         CASE WHEN column_name IS NULL OR column_name NOT IN ('FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME',
                   'CREDIT_CARD_NO', 'FULL_STREET_ADDRESS', 'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY',
                   'CUST_ZIP', 'CUST_PHONE', 'CUST_EMAIL') THEN 'not_editable'
              WHEN ssn NOT IN (SELECT ssn FROM customers) THEN 'unknown_customer'
              WHEN new_value IS NULL THEN 'null_value'
              WHEN length(trim(new_value)) > CASE column_name
                     WHEN 'FIRST_NAME' THEN 30 WHEN 'MIDDLE_NAME' THEN 30 WHEN 'LAST_NAME' THEN 30
                     WHEN 'CREDIT_CARD_NO' THEN 19 WHEN 'FULL_STREET_ADDRESS' THEN 150
                     WHEN 'CUST_CITY' THEN 30 WHEN 'CUST_STATE' THEN 30 WHEN 'CUST_COUNTRY' THEN 50
                     WHEN 'CUST_ZIP' THEN 10 WHEN 'CUST_PHONE' THEN 13 ELSE 60 END THEN 'too_long'
         END AS early
  FROM customer_edits),
edit_review AS (
  SELECT edit_id, ssn, column_name, edited_at, v,
         CASE WHEN early IS NOT NULL THEN early
              WHEN min(CASE WHEN early IS NULL THEN v END) OVER w
                   <> max(CASE WHEN early IS NULL THEN v END) OVER w THEN 'tied' END AS reason
  FROM edit_early
  WINDOW w AS (PARTITION BY ssn, column_name, edited_at)),
usable_edits AS (
  SELECT edit_id, CAST(ssn AS INTEGER) AS ssn, lower(column_name) AS col, edited_at, v
  FROM edit_review WHERE reason IS NULL),
customer_cells AS (
  SELECT ssn, 'first_name' AS col, first_name AS base_value FROM customers
  UNION ALL SELECT ssn, 'middle_name', middle_name FROM customers
  UNION ALL SELECT ssn, 'last_name', last_name FROM customers
  UNION ALL SELECT ssn, 'credit_card_no', credit_card_no FROM customers
  UNION ALL SELECT ssn, 'full_street_address', full_street_address FROM customers
  UNION ALL SELECT ssn, 'cust_city', cust_city FROM customers
  UNION ALL SELECT ssn, 'cust_state', cust_state FROM customers
  UNION ALL SELECT ssn, 'cust_country', cust_country FROM customers
  UNION ALL SELECT ssn, 'cust_zip', cust_zip FROM customers
  UNION ALL SELECT ssn, 'cust_phone', cust_phone FROM customers
  UNION ALL SELECT ssn, 'cust_email', cust_email FROM customers)
