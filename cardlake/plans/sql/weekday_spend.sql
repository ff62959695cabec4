SELECT CAST(isodow(day) AS INTEGER) AS weekday, category, count(*) AS transactions,
       sum(transaction_value) AS total
FROM transactions WHERE day IS NOT NULL GROUP BY 1, 2
