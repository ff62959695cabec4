SELECT p.ssn, p.transactions, p.total, CAST(p.total AS DOUBLE) / p.valued AS avg_value,
       p.first_day, p.last_day, f.category AS top_category, p.categories
FROM (SELECT c.ssn, count(*) AS transactions, sum(t.transaction_value) AS total,
             count(t.transaction_value) AS valued, min(t.day) AS first_day, max(t.day) AS last_day,
             count(DISTINCT t.category) AS categories
      FROM transactions t JOIN customers c ON c.ssn = t.cust_ssn GROUP BY c.ssn) p
LEFT JOIN (SELECT cust_ssn, category FROM (
             SELECT cust_ssn, category, row_number() OVER (PARTITION BY cust_ssn ORDER BY total DESC NULLS LAST, category) AS r
             FROM (SELECT cust_ssn, category, sum(transaction_value) AS total FROM transactions
                   WHERE cust_ssn IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2))
           WHERE r = 1) f ON f.cust_ssn = p.ssn
