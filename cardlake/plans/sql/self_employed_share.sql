SELECT self_employed, n, 100.0 * n / sum(n) OVER () AS pct
FROM (SELECT min(self_employed) AS self_employed, count(*) AS n FROM loans
      WHERE self_employed IS NOT NULL GROUP BY lower(self_employed))
