SELECT income, 'Approved %' AS status, approved_pct AS pct FROM (
  SELECT min(income) AS income,
         CASE WHEN count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) > 0
              THEN 100.0 * count(*) FILTER (WHERE lower(application_status) = 'y')
                   / count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) END AS approved_pct
  FROM loans GROUP BY lower(income))
UNION ALL
SELECT income, 'Denied %', denied_pct FROM (
  SELECT min(income) AS income,
         CASE WHEN count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) > 0
              THEN 100.0 * count(*) FILTER (WHERE lower(application_status) = 'n')
                   / count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) END AS denied_pct
  FROM loans GROUP BY lower(income))
