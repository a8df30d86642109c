SELECT * FROM csv_customers
