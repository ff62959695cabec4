SELECT table_name, key_value, column_name, length FROM (
  SELECT 'branches' AS table_name, CAST(branch_code AS VARCHAR) AS key_value, c.name AS column_name,
         CAST(length(c.val) AS INTEGER) AS length, c.width
  FROM branches, unnest([{'name': 'branch_name', 'val': branch_name, 'width': 100},
                         {'name': 'branch_street', 'val': branch_street, 'width': 100},
                         {'name': 'branch_city', 'val': branch_city, 'width': 50},
                         {'name': 'branch_state', 'val': branch_state, 'width': 50},
                         {'name': 'branch_zip', 'val': branch_zip, 'width': 10},
                         {'name': 'branch_phone', 'val': branch_phone, 'width': 13}]) AS t(c)
  UNION ALL
  SELECT 'customers', CAST(ssn AS VARCHAR), c.name, CAST(length(c.val) AS INTEGER), c.width
  FROM customers, unnest([{'name': 'first_name', 'val': first_name, 'width': 30},
                          {'name': 'middle_name', 'val': middle_name, 'width': 30},
                          {'name': 'last_name', 'val': last_name, 'width': 30},
                          {'name': 'credit_card_no', 'val': credit_card_no, 'width': 19},
                          {'name': 'full_street_address', 'val': full_street_address, 'width': 150},
                          {'name': 'cust_city', 'val': cust_city, 'width': 30},
                          {'name': 'cust_state', 'val': cust_state, 'width': 30},
                          {'name': 'cust_country', 'val': cust_country, 'width': 50},
                          {'name': 'cust_zip', 'val': cust_zip, 'width': 10},
                          {'name': 'cust_phone', 'val': cust_phone, 'width': 13},
                          {'name': 'cust_email', 'val': cust_email, 'width': 60}]) AS t(c)
  UNION ALL
  SELECT 'transactions', CAST(transaction_id AS VARCHAR), c.name, CAST(length(c.val) AS INTEGER), c.width
  FROM transactions, unnest([{'name': 'cust_cc_no', 'val': cust_cc_no, 'width': 19},
                             {'name': 'timeid', 'val': timeid, 'width': 8},
                             {'name': 'transaction_type', 'val': transaction_type, 'width': 50}]) AS t(c)
  UNION ALL
  SELECT 'loans', application_id, c.name, CAST(length(c.val) AS INTEGER), c.width
  FROM loans, unnest([{'name': 'application_id', 'val': application_id, 'width': 30},
                      {'name': 'application_status', 'val': application_status, 'width': 2},
                      {'name': 'dependents', 'val': dependents, 'width': 3},
                      {'name': 'education', 'val': education, 'width': 12},
                      {'name': 'gender', 'val': gender, 'width': 20},
                      {'name': 'income', 'val': income, 'width': 20},
                      {'name': 'married', 'val': married, 'width': 3},
                      {'name': 'property_area', 'val': property_area, 'width': 20},
                      {'name': 'self_employed', 'val': self_employed, 'width': 20}]) AS t(c))
WHERE length > width
UNION ALL
SELECT 'transactions', CAST(TRANSACTION_ID AS VARCHAR), 'transaction_value', CAST(NULL AS INTEGER)
FROM cr_ok WHERE abs(TRANSACTION_VALUE) > 99999999.99
