SELECT f.sale_id, f.order_id, p.name AS product_name, c.full_name AS customer_name,
       d.date, f.quantity, f.amount
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_date d ON f.date_id = d.date_id
ORDER BY f.sale_id LIMIT 12
