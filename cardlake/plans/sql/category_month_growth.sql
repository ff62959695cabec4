SELECT a.category, a.year_month, a.total, p.total AS prev_total,
       CASE WHEN p.total <> 0 THEN CAST((a.total - p.total) * 100 AS DOUBLE) / CAST(p.total AS DOUBLE) END AS growth_pct
FROM (SELECT category, year_month, sum(transaction_value) AS total FROM transactions
      WHERE year_month IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT category, year_month, sum(transaction_value) AS total FROM transactions
           WHERE year_month IS NOT NULL GROUP BY 1, 2) p
  ON p.category IS NOT DISTINCT FROM a.category
 AND p.year_month = CASE WHEN a.year_month % 100 = 1 THEN (a.year_month // 100 - 1) * 100 + 12
                         ELSE a.year_month - 1 END
