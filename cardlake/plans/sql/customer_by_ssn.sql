SELECT * FROM customers WHERE ssn = 987654321
