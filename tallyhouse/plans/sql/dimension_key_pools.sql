SELECT 'product' AS pool, row_number() OVER (ORDER BY product_id) AS position, product_id AS key_value FROM dim_product
UNION ALL
SELECT 'customer', row_number() OVER (ORDER BY customer_id), customer_id FROM dim_customer
UNION ALL
SELECT 'date', row_number() OVER (ORDER BY date_id), date_id FROM dim_date
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
