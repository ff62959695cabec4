SELECT status, n, 100.0 * n / sum(n) OVER () AS pct
FROM (SELECT CASE WHEN lower(application_status) = 'y' THEN 'Approved'
                  WHEN lower(application_status) = 'n' THEN 'Denied' ELSE application_status END AS status,
             count(*) AS n
      FROM loans WHERE lower(gender) = 'male' AND lower(married) = 'yes' AND application_status IS NOT NULL
      GROUP BY 1)
