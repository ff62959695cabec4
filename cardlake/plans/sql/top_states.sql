SELECT cust_state AS state, count(*) AS customers FROM customers GROUP BY cust_state
ORDER BY customers DESC, state ASC NULLS LAST LIMIT 10
