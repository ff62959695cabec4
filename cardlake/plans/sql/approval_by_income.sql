SELECT min(income) AS income,
       count(*) FILTER (WHERE lower(application_status) = 'y') AS approved,
       count(*) FILTER (WHERE lower(application_status) = 'n') AS denied,
       count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) AS total,
       CASE WHEN count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) > 0
            THEN 100.0 * count(*) FILTER (WHERE lower(application_status) = 'y')
                 / count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) END AS approved_pct,
       CASE WHEN count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) > 0
            THEN 100.0 * count(*) FILTER (WHERE lower(application_status) = 'n')
                 / count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) END AS denied_pct
FROM loans GROUP BY lower(income)
