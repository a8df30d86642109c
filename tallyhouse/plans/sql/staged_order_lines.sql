SELECT * FROM stg_order_lines
