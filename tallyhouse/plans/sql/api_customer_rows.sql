SELECT * FROM api_customers
