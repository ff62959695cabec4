SELECT transaction_id, day, received_at,
       CAST(floor(epoch(received_at - CAST(day AS TIMESTAMP)) / 86400) AS INTEGER) AS delay_days
FROM transactions
WHERE day IS NOT NULL AND received_at > CAST(day AS TIMESTAMP) + INTERVAL 48 HOUR
