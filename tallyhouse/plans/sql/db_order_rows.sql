SELECT * FROM db_orders
