SELECT category, rank, branch_code, total FROM (
  SELECT category, branch_code, total,
         row_number() OVER (PARTITION BY category ORDER BY total DESC NULLS LAST, branch_code) AS rank
  FROM (SELECT category, branch_code, sum(transaction_value) AS total FROM transactions
        WHERE branch_code IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
