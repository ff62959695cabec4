SELECT transaction_id, cust_ssn, day, cust_cc_no, card_no AS card_in_force, valid_from,
       CASE WHEN change_id IS NULL THEN 'no_history' WHEN card_no IS NULL THEN 'withdrawn' ELSE 'other_card' END AS reason
FROM (SELECT *, try_strptime(timeid, '%Y%m%d')::DATE AS day FROM transactions WHERE cust_ssn IS NOT NULL AND year_month IS NOT NULL) t
ASOF LEFT JOIN (SELECT ssn, valid_from, max(change_id) AS change_id, arg_max(struct_pack(c := card_no), change_id).c AS card_no
                FROM card_changes GROUP BY ssn, valid_from) c
  ON t.cust_ssn = c.ssn AND t.day >= c.valid_from
WHERE change_id IS NULL OR card_no IS NULL OR cust_cc_no IS DISTINCT FROM card_no
