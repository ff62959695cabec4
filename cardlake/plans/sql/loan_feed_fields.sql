SELECT source, field, type, count(*) AS objects,
       CASE WHEN lower(field) IN ('application_id', 'application_status', 'credit_history', 'dependents', 'education', 'gender',
                                  'income', 'married', 'property_area', 'self_employed') THEN lower(field) END AS column_name
FROM (SELECT source, unnest(json_keys(o)) AS field,
             CASE unnest(list_transform(json_keys(o), lambda k: json_type(o, '$."' || k || '"')))
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                  WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type
      FROM (SELECT 'loan_feed' AS source, o FROM lf_objs
            UNION ALL
            SELECT 'loan_pages', unnest(a)
            FROM (SELECT CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.applications') = 'ARRAY'
                              THEN CAST(json_extract(body, '$.applications') AS JSON[]) END AS a FROM loan_pages)
            WHERE len(a) = len(list_filter(a, lambda e: json_type(e) = 'OBJECT'))))
GROUP BY source, field, type
