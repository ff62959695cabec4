SELECT cohort, k, cohort_size, active, active * 100.0 / cohort_size AS retention_pct
FROM (
  SELECT cohort, CAST((year_month // 100 * 12 + year_month % 100) - (cohort // 100 * 12 + cohort % 100) AS INTEGER) AS k,
         count(DISTINCT cust_ssn) AS active
  FROM (SELECT cust_ssn, year_month, min(year_month) OVER (PARTITION BY cust_ssn) AS cohort
        FROM transactions WHERE cust_ssn IS NOT NULL AND year_month IS NOT NULL)
  GROUP BY 1, 2) a
JOIN (SELECT cohort, count(*) AS cohort_size FROM (
        SELECT cust_ssn, min(year_month) AS cohort FROM transactions
        WHERE cust_ssn IS NOT NULL AND year_month IS NOT NULL GROUP BY cust_ssn) GROUP BY cohort) s
USING (cohort)
