SELECT m AS month, strftime(make_date(2000, m, 1), '%B') AS month_name, n AS transactions
FROM (SELECT CAST(month(day) AS INTEGER) AS m, count(*) AS n FROM transactions
      WHERE day IS NOT NULL GROUP BY 1 ORDER BY n DESC, m ASC LIMIT 3)
