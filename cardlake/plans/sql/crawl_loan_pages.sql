SELECT url, coalesce(n, 3) AS requests, n IS NOT NULL AS loaded, len(a) AS applications, next_url
FROM (
  WITH RECURSIVE answers AS (
    SELECT url, entry, row_number() OVER (PARTITION BY url ORDER BY response_id) AS n, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.applications') = 'ARRAY'
                THEN CAST(json_extract(body, '$.applications') AS JSON[]) END AS a,
           CASE WHEN json_valid(body) AND json_type(body, '$.next') = 'VARCHAR' THEN json_extract_string(body, '$.next') END AS next_url
    FROM loan_pages),
  good AS (SELECT url, n, a, next_url FROM answers
           WHERE n <= 3 AND len(a) = len(list_filter(a, lambda e: json_type(e) = 'OBJECT'))
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY n) = 1),
  reached AS (SELECT DISTINCT url FROM loan_pages WHERE entry
              UNION SELECT next_url FROM reached JOIN good USING (url) WHERE next_url IS NOT NULL)
  SELECT url, n, a, next_url FROM reached LEFT JOIN good USING (url))
