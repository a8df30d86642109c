SELECT * FROM csv_orders
