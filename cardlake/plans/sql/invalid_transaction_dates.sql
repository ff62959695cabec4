SELECT transaction_id, timeid,
       CASE WHEN timeid IS NULL THEN 'missing_part' ELSE 'impossible_date' END AS reason
FROM transactions WHERE day IS NULL
