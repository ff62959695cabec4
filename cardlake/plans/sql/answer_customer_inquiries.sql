SELECT i.inquiry_id, c.*
FROM inquiries i JOIN customers c
  ON c.ssn = try_cast(regexp_replace(i.ssn_text, '^\s+|\s+$', '', 'g') AS INTEGER)
WHERE i.kind = 'customer' AND regexp_matches(regexp_replace(i.ssn_text, '^\s+|\s+$', '', 'g'), '^[0-9]{9}$')
