SELECT CAST(month(day) AS INTEGER) AS month, strftime(make_date(2000, CAST(month(day) AS INTEGER), 1), '%b') AS month_abbr,
       category, sum(transaction_value) AS total
FROM transactions WHERE day IS NOT NULL GROUP BY 1, 2, 3
