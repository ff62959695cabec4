SELECT c.ssn,
       coalesce(e.first_name, c.first_name) AS first_name,
       coalesce(e.middle_name, c.middle_name) AS middle_name,
       coalesce(e.last_name, c.last_name) AS last_name,
       coalesce(e.credit_card_no, c.credit_card_no) AS credit_card_no,
       coalesce(e.full_street_address, c.full_street_address) AS full_street_address,
       coalesce(e.cust_city, c.cust_city) AS cust_city,
       coalesce(e.cust_state, c.cust_state) AS cust_state,
       coalesce(e.cust_country, c.cust_country) AS cust_country,
       coalesce(e.cust_zip, c.cust_zip) AS cust_zip,
       coalesce(e.cust_phone, c.cust_phone) AS cust_phone,
       coalesce(e.cust_email, c.cust_email) AS cust_email,
       CASE WHEN coalesce(e.first_name, c.first_name) IS DISTINCT FROM c.first_name
              OR coalesce(e.middle_name, c.middle_name) IS DISTINCT FROM c.middle_name
              OR coalesce(e.last_name, c.last_name) IS DISTINCT FROM c.last_name
              OR coalesce(e.credit_card_no, c.credit_card_no) IS DISTINCT FROM c.credit_card_no
              OR coalesce(e.full_street_address, c.full_street_address) IS DISTINCT FROM c.full_street_address
              OR coalesce(e.cust_city, c.cust_city) IS DISTINCT FROM c.cust_city
              OR coalesce(e.cust_state, c.cust_state) IS DISTINCT FROM c.cust_state
              OR coalesce(e.cust_country, c.cust_country) IS DISTINCT FROM c.cust_country
              OR coalesce(e.cust_zip, c.cust_zip) IS DISTINCT FROM c.cust_zip
              OR coalesce(e.cust_phone, c.cust_phone) IS DISTINCT FROM c.cust_phone
              OR coalesce(e.cust_email, c.cust_email) IS DISTINCT FROM c.cust_email
            THEN TIMESTAMP '2022-07-01 00:00:00' ELSE c.last_updated END AS last_updated
FROM customers c
LEFT JOIN (
  SELECT ssn,
         max(CASE WHEN column_name = 'FIRST_NAME' THEN v END) AS first_name,
         max(CASE WHEN column_name = 'MIDDLE_NAME' THEN v END) AS middle_name,
         max(CASE WHEN column_name = 'LAST_NAME' THEN v END) AS last_name,
         max(CASE WHEN column_name = 'CREDIT_CARD_NO' THEN v END) AS credit_card_no,
         max(CASE WHEN column_name = 'FULL_STREET_ADDRESS' THEN v END) AS full_street_address,
         max(CASE WHEN column_name = 'CUST_CITY' THEN v END) AS cust_city,
         max(CASE WHEN column_name = 'CUST_STATE' THEN v END) AS cust_state,
         max(CASE WHEN column_name = 'CUST_COUNTRY' THEN v END) AS cust_country,
         max(CASE WHEN column_name = 'CUST_ZIP' THEN v END) AS cust_zip,
         max(CASE WHEN column_name = 'CUST_PHONE' THEN v END) AS cust_phone,
         max(CASE WHEN column_name = 'CUST_EMAIL' THEN v END) AS cust_email
  FROM (
    SELECT ssn, column_name, arg_max(trim(new_value), (edited_at, edit_id)) AS v
    FROM customer_edits
    WHERE column_name IN ('FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CREDIT_CARD_NO',
                          'FULL_STREET_ADDRESS', 'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY',
                          'CUST_ZIP', 'CUST_PHONE', 'CUST_EMAIL')
      AND edit_id NOT IN (
        SELECT edit_id FROM (
          SELECT edit_id, early, min(CASE WHEN early IS NULL THEN v END) OVER w AS lo,
                 max(CASE WHEN early IS NULL THEN v END) OVER w AS hi
          FROM (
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
            FROM customer_edits)
          WINDOW w AS (PARTITION BY ssn, column_name, edited_at))
        WHERE early IS NOT NULL OR lo <> hi)
    GROUP BY ssn, column_name)
  GROUP BY ssn) e ON e.ssn = c.ssn
