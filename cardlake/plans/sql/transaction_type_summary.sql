SELECT category, count(*) AS orders, sum(transaction_value) AS total
FROM transactions GROUP BY category
