SELECT 'csv' AS source, 'products' AS entity, CAST(product_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT product_id, name, category, price, stock, count(*) AS n FROM csv_products GROUP BY ALL) GROUP BY product_id HAVING sum(n) > 1
UNION ALL
SELECT 'csv' AS source, 'customers' AS entity, CAST(customer_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT customer_id, full_name, email, phone, city, country, count(*) AS n FROM csv_customers GROUP BY ALL) GROUP BY customer_id HAVING sum(n) > 1
UNION ALL
SELECT 'csv' AS source, 'orders' AS entity, CAST(order_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT order_id, customer_id, order_date, status, count(*) AS n FROM csv_orders GROUP BY ALL) GROUP BY order_id HAVING sum(n) > 1
UNION ALL
SELECT 'csv' AS source, 'order_lines' AS entity, CAST(order_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT order_id, product_id, quantity, amount, count(*) AS n FROM csv_lines GROUP BY ALL) GROUP BY order_id, product_id HAVING sum(n) > 1
UNION ALL
SELECT 'db' AS source, 'orders' AS entity, CAST(order_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT order_id, customer_id, order_date, status, count(*) AS n FROM db_orders GROUP BY ALL) GROUP BY order_id HAVING sum(n) > 1
UNION ALL
SELECT 'db' AS source, 'order_lines' AS entity, CAST(order_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT order_id, product_id, quantity, amount, count(*) AS n FROM db_lines GROUP BY ALL) GROUP BY order_id, product_id HAVING sum(n) > 1
UNION ALL
SELECT 'api' AS source, 'products' AS entity, CAST(product_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT product_id, name, category, price, stock, count(*) AS n FROM api_products GROUP BY ALL) GROUP BY product_id HAVING sum(n) > 1
UNION ALL
SELECT 'api' AS source, 'customers' AS entity, CAST(customer_id AS VARCHAR) AS entity_key, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS variants FROM (SELECT customer_id, full_name, email, phone, city, country, count(*) AS n FROM api_customers GROUP BY ALL) GROUP BY customer_id HAVING sum(n) > 1
