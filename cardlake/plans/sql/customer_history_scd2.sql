SELECT ssn, CAST(row_number() OVER (PARTITION BY ssn ORDER BY is_edit, valid_from) AS INTEGER) AS version,
       valid_from, lead(valid_from) OVER (PARTITION BY ssn ORDER BY is_edit, valid_from) AS valid_to,
       lead(is_edit) OVER (PARTITION BY ssn ORDER BY is_edit, valid_from) IS NULL AS is_current,
       first_name, middle_name, last_name, credit_card_no, full_street_address, cust_city,
       cust_state, cust_country, cust_zip, cust_phone, cust_email
FROM (
  SELECT ssn, 0 AS is_edit, last_updated AS valid_from, first_name, middle_name, last_name, credit_card_no,
         full_street_address, cust_city, cust_state, cust_country, cust_zip, cust_phone, cust_email
  FROM customers
  UNION ALL
  SELECT t.ssn, 1, t.edited_at,
         max(CASE WHEN s.col = 'first_name' THEN s.val END),
         max(CASE WHEN s.col = 'middle_name' THEN s.val END),
         max(CASE WHEN s.col = 'last_name' THEN s.val END),
         max(CASE WHEN s.col = 'credit_card_no' THEN s.val END),
         max(CASE WHEN s.col = 'full_street_address' THEN s.val END),
         max(CASE WHEN s.col = 'cust_city' THEN s.val END),
         max(CASE WHEN s.col = 'cust_state' THEN s.val END),
         max(CASE WHEN s.col = 'cust_country' THEN s.val END),
         max(CASE WHEN s.col = 'cust_zip' THEN s.val END),
         max(CASE WHEN s.col = 'cust_phone' THEN s.val END),
         max(CASE WHEN s.col = 'cust_email' THEN s.val END)
  FROM (
    SELECT DISTINCT ssn, edited_at FROM (
      SELECT ssn, col, edited_at, value,
             value IS DISTINCT FROM coalesce(lag(value) OVER (PARTITION BY ssn, col ORDER BY edited_at),
                                             (SELECT base_value FROM customer_cells b WHERE b.ssn = a.ssn AND b.col = a.col)) AS changed
      FROM (SELECT ssn, col, edited_at, arg_max(v, edit_id) AS value FROM usable_edits GROUP BY 1, 2, 3) a)
    WHERE changed) t
  JOIN (
    SELECT c.ssn, c.col, i.edited_at AS at,
           coalesce((SELECT arg_max(u.value, u.edited_at) FROM
                       (SELECT ssn, col, edited_at, arg_max(v, edit_id) AS value FROM usable_edits GROUP BY 1, 2, 3) u
                     WHERE u.ssn = c.ssn AND u.col = c.col AND u.edited_at <= i.edited_at),
                    c.base_value) AS val
    FROM customer_cells c JOIN (SELECT DISTINCT ssn, edited_at FROM usable_edits) i ON i.ssn = c.ssn) s
    ON s.ssn = t.ssn AND s.at = t.edited_at
  GROUP BY t.ssn, t.edited_at)
