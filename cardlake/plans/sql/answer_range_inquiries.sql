SELECT r.inquiry_id, t.transaction_id, t.transaction_type, t.transaction_value, t.timeid
FROM (
  SELECT inquiry_id, regexp_replace(card_text, '^\s+|\s+$', '', 'g') AS card,
         strftime(CAST(try_strptime(regexp_replace(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE), '%Y%m%d') AS s,
         strftime(CAST(try_strptime(regexp_replace(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE), '%Y%m%d') AS e
  FROM inquiries
  WHERE kind = 'range' AND regexp_matches(regexp_replace(card_text, '^\s+|\s+$', '', 'g'), '^[0-9]{16}$')
    AND regexp_matches(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')
    AND regexp_matches(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')) r
JOIN transactions t ON t.cust_cc_no = r.card AND t.timeid BETWEEN r.s AND r.e
WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.s < r.e
