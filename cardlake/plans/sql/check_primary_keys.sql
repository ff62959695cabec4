SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason, rows
FROM (
  SELECT 'raw_branch' AS table_name, CAST(BRANCH_CODE AS VARCHAR) AS key_value, count(*) AS rows FROM raw_branch GROUP BY 2
  UNION ALL SELECT 'raw_customer', CAST(SSN AS VARCHAR), count(*) FROM raw_customer GROUP BY 2
  UNION ALL SELECT 'raw_credit', CAST(TRANSACTION_ID AS VARCHAR), count(*) FROM raw_credit GROUP BY 2
  UNION ALL SELECT 'loan_feed', app_id, count(*) FROM (
    SELECT (SELECT json_extract_string(o, '$."' || k || '"') FROM unnest(json_keys(o)) AS t(k)
            WHERE lower(k) = 'application_id' LIMIT 1) AS app_id
    FROM (SELECT unnest(CAST(body AS JSON[])) AS o FROM (
            SELECT body FROM loan_feed
            WHERE http_status = 200
              AND CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                       THEN json_array_length(body) = len(list_filter(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
                       ELSE false END)))
  GROUP BY 2)
WHERE key_value IS NULL OR rows >= 2
