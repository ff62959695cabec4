SELECT a.inquiry_id, c.first_name || ' ' || c.last_name AS full_name, t.transaction_id,
       CAST(day(t.day) AS INTEGER) AS day
FROM (SELECT inquiry_id, CAST(regexp_replace(zip_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 0)) AS zip,
             CAST(try_strptime(regexp_replace(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE) AS d
      FROM inquiries
      WHERE kind = 'zip_month' AND regexp_matches(regexp_replace(zip_text, '^\s+|\s+$', '', 'g'), '^[0-9]{5}$')
        AND regexp_matches(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')) a
JOIN customers c ON regexp_matches(trim(c.cust_zip), '^[0-9]+$')
                AND try_cast(trim(c.cust_zip) AS DECIMAL(38, 0)) = a.zip
JOIN transactions t ON t.cust_ssn = c.ssn AND t.year_month = year(a.d) * 100 + month(a.d)
WHERE a.d IS NOT NULL
