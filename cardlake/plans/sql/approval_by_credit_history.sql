SELECT credit_history, count(*) AS applications,
       count(*) FILTER (WHERE lower(application_status) = 'y') AS approved,
       count(*) FILTER (WHERE lower(application_status) = 'n') AS denied,
       CASE WHEN count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) > 0
            THEN 100.0 * count(*) FILTER (WHERE lower(application_status) = 'y')
                 / count(*) FILTER (WHERE lower(application_status) IN ('y', 'n')) END AS approval_pct
FROM loans GROUP BY credit_history
