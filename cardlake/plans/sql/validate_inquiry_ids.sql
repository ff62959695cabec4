SELECT inquiry_id, field, raw, valid, CASE WHEN valid THEN regexp_replace(raw, '^\s+|\s+$', '', 'g') END AS clean
FROM (
  SELECT inquiry_id, field, raw,
         regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'),
                        CASE field WHEN 'zip_text' THEN '^[0-9]{5}$' WHEN 'ssn_text' THEN '^[0-9]{9}$'
                                   ELSE '^[0-9]{16}$' END) AS valid
  FROM (SELECT inquiry_id, 'zip_text' AS field, zip_text AS raw FROM inquiries
        UNION ALL SELECT inquiry_id, 'ssn_text', ssn_text FROM inquiries
        UNION ALL SELECT inquiry_id, 'card_text', card_text FROM inquiries)
  WHERE raw IS NOT NULL)
