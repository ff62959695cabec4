SELECT day, count(*) AS transactions, sum(transaction_value) AS total,
       count(*) FILTER (WHERE transaction_value < 0) AS refunds
FROM transactions WHERE day IS NOT NULL GROUP BY day
