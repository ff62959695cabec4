SELECT inquiry_id, category, amount, sum(amount) OVER (PARTITION BY inquiry_id) AS bill_total
FROM (
  SELECT a.inquiry_id, t.category, sum(t.transaction_value) AS amount
  FROM (SELECT inquiry_id, regexp_replace(card_text, '^\s+|\s+$', '', 'g') AS card,
               CAST(try_strptime(regexp_replace(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE) AS d
        FROM inquiries
        WHERE kind = 'bill' AND regexp_matches(regexp_replace(card_text, '^\s+|\s+$', '', 'g'), '^[0-9]{16}$')
          AND regexp_matches(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')) a
  JOIN transactions t ON t.cust_cc_no = a.card AND t.year_month = year(a.d) * 100 + month(a.d)
  WHERE a.d IS NOT NULL
  GROUP BY 1, 2)
