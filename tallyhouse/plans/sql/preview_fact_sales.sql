SELECT sale_id, order_id, product_id, customer_id, date_id, quantity, amount FROM fact_sales ORDER BY sale_id LIMIT 12
