SELECT inquiry_id, s AS start_day, e AS end_day,
       s IS NOT NULL AND e IS NOT NULL AND s < e AS valid,
       CASE WHEN s IS NULL OR e IS NULL THEN 'bad_date' WHEN NOT (s < e) THEN 'not_before' END AS reason
FROM (
  SELECT inquiry_id,
         CASE WHEN regexp_matches(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')
              THEN CAST(try_strptime(regexp_replace(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE) END AS s,
         CASE WHEN regexp_matches(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}\s+[0-9]{2}\s+[0-9]{2}$')
              THEN CAST(try_strptime(regexp_replace(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '%Y %m %d') AS DATE) END AS e
  FROM inquiries WHERE kind = 'range')
