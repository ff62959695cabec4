SELECT inquiry_id, field, d IS NOT NULL AS valid, d AS day
FROM (
  SELECT inquiry_id, field,
         CASE WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')
              THEN CAST(try_strptime(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                                     '%Y %m %d') AS DATE) END AS d
  FROM (SELECT inquiry_id, 'start_text' AS field, start_text AS raw FROM inquiries
        UNION ALL SELECT inquiry_id, 'end_text', end_text FROM inquiries)
  WHERE raw IS NOT NULL)
