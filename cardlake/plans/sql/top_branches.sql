SELECT code AS branch_code, total, row_number() OVER (ORDER BY total DESC NULLS LAST, code ASC NULLS LAST) = 1 AS is_top
FROM (SELECT CASE WHEN b.branch_code IS NOT NULL THEN t.branch_code END AS code,
             sum(t.transaction_value) AS total
      FROM transactions t LEFT JOIN branches b ON b.branch_code = t.branch_code
      WHERE lower(t.category) = 'healthcare' GROUP BY 1
      ORDER BY total DESC NULLS LAST, code ASC NULLS LAST LIMIT 10)
