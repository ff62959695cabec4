SELECT a.branch_code, a.year_month, b.branch_state, a.transactions, a.total,
       CASE WHEN sum(a.total) OVER (PARTITION BY a.year_month) <> 0
            THEN CAST(a.total * 100 AS DOUBLE) / CAST(sum(a.total) OVER (PARTITION BY a.year_month) AS DOUBLE) END AS share_pct
FROM (SELECT branch_code, year_month, count(*) AS transactions, sum(transaction_value) AS total
      FROM transactions WHERE branch_code IS NOT NULL AND year_month IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN branches b ON b.branch_code = a.branch_code
