SELECT * FROM stg_order_lines WHERE order_id NOT IN (SELECT order_id FROM stg_orders)
