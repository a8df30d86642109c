SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS entity_key, string_agg(source, ',' ORDER BY rnk) AS sources, arg_max(source, rnk) AS winner
FROM (
    SELECT product_id, name, category, price, stock, 'csv' AS source, 1 AS rnk FROM csv_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL SELECT product_id, name, category, price, stock, 'api' AS source, 3 AS rnk FROM api_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY response_id DESC, element_no DESC) = 1
) w GROUP BY product_id HAVING count(*) > 1 AND count(DISTINCT (product_id, name, category, price, stock)) > 1
UNION ALL
SELECT 'customers' AS entity, CAST(customer_id AS VARCHAR) AS entity_key, string_agg(source, ',' ORDER BY rnk) AS sources, arg_max(source, rnk) AS winner
FROM (
    SELECT customer_id, full_name, email, phone, city, country, 'csv' AS source, 1 AS rnk FROM csv_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL SELECT customer_id, full_name, email, phone, city, country, 'api' AS source, 3 AS rnk FROM api_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY response_id DESC, element_no DESC) = 1
) w GROUP BY customer_id HAVING count(*) > 1 AND count(DISTINCT (customer_id, full_name, email, phone, city, country)) > 1
UNION ALL
SELECT 'orders' AS entity, CAST(order_id AS VARCHAR) AS entity_key, string_agg(source, ',' ORDER BY rnk) AS sources, arg_max(source, rnk) AS winner
FROM (
    SELECT order_id, customer_id, order_date, status, 'csv' AS source, 1 AS rnk FROM csv_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL SELECT order_id, customer_id, order_date, status, 'db' AS source, 2 AS rnk FROM db_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY 1) = 1
) w GROUP BY order_id HAVING count(*) > 1 AND count(DISTINCT (order_id, customer_id, order_date, status)) > 1
UNION ALL
SELECT 'order_lines' AS entity, CAST(order_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR) AS entity_key, string_agg(source, ',' ORDER BY rnk) AS sources, arg_max(source, rnk) AS winner
FROM (
    SELECT order_id, product_id, quantity, amount, 'csv' AS source, 1 AS rnk FROM csv_lines QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL SELECT order_id, product_id, quantity, amount, 'db' AS source, 2 AS rnk FROM db_lines QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY 1) = 1
) w GROUP BY order_id, product_id HAVING count(*) > 1 AND count(DISTINCT (order_id, product_id, quantity, amount)) > 1
