SELECT branch_code, branch_name, branch_street, branch_city, branch_state, branch_zip,
       branch_phone, last_updated
FROM branches
