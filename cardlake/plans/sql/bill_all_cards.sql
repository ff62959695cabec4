SELECT cust_cc_no, CAST(year_month // 100 AS INTEGER) AS year, CAST(year_month % 100 AS INTEGER) AS month,
       category, amount, lines,
       sum(amount) OVER (PARTITION BY cust_cc_no, year_month) AS bill_total
FROM (SELECT cust_cc_no, year_month, category, sum(transaction_value) AS amount, count(*) AS lines
      FROM transactions WHERE year_month IS NOT NULL AND cust_cc_no IS NOT NULL GROUP BY 1, 2, 3)
