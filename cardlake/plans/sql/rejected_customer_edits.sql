SELECT edit_id, ssn, column_name, reason FROM edit_review WHERE reason IS NOT NULL
