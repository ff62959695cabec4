SELECT state, category, total, customers,
       CASE WHEN sum(total) OVER (PARTITION BY state) <> 0
            THEN CAST(total * 100 AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY state) AS DOUBLE) END AS pct
FROM (SELECT c.cust_state AS state, t.category, sum(t.transaction_value) AS total,
             count(DISTINCT c.ssn) AS customers
      FROM transactions t JOIN customers c ON c.ssn = t.cust_ssn GROUP BY 1, 2)
