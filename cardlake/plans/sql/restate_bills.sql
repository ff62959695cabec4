SELECT cust_cc_no, CAST(year_month // 100 AS INTEGER) AS year, CAST(year_month % 100 AS INTEGER) AS month,
       count(*) FILTER (NOT late) AS issued_lines, sum(transaction_value) FILTER (NOT late) AS issued_total,
       count(*) FILTER (late) AS late_lines, sum(transaction_value) FILTER (late) AS late_total,
       sum(transaction_value) AS bill_total
FROM (SELECT *, received_at >= date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS late FROM transactions)
WHERE year_month IS NOT NULL AND cust_cc_no IS NOT NULL
GROUP BY cust_cc_no, year_month
HAVING count(*) FILTER (late) > 0
