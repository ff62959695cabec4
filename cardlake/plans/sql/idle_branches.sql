SELECT branch_code, branch_state, branch_city FROM branches
WHERE branch_code NOT IN (SELECT branch_code FROM transactions WHERE branch_code IS NOT NULL)
