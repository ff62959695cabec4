SELECT credit_card_no, count(*) AS customers, list_sort(list(ssn)) AS ssns
FROM customers WHERE credit_card_no IS NOT NULL GROUP BY credit_card_no HAVING count(*) >= 2
