SELECT cust_cc_no, day,
       sum(spend) OVER (PARTITION BY cust_cc_no ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS spend_30d,
       sum(n) OVER (PARTITION BY cust_cc_no ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS txns_30d
FROM (SELECT cust_cc_no, day, sum(transaction_value) AS spend, count(*) AS n FROM transactions
      WHERE day IS NOT NULL AND cust_cc_no IS NOT NULL GROUP BY 1, 2)
