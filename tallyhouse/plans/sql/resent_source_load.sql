, resent_lines AS (
  (SELECT order_id, product_id, quantity, amount FROM csv_lines
   QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY file_name DESC, line_no DESC) = 1)
  UNION ALL
  SELECT order_id, product_id, quantity, amount FROM stg_order_lines s
  WHERE source <> 'csv' AND NOT EXISTS (SELECT 1 FROM csv_lines c WHERE c.order_id = s.order_id AND c.product_id = s.product_id)
),
resent_orders AS (
  (SELECT order_id, customer_id, order_date FROM csv_orders
   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1)
  UNION ALL
  SELECT order_id, customer_id, order_date FROM stg_orders
  WHERE source <> 'csv' AND order_id NOT IN (SELECT order_id FROM csv_orders WHERE order_id IS NOT NULL)
),
resent_sales AS (
  SELECT l.order_id, l.product_id, o.customer_id, TRY_CAST(replace(o.order_date, '-', '') AS INTEGER) AS date_id, l.quantity, l.amount
  FROM resent_lines l JOIN resent_orders o ON o.order_id = l.order_id
)
SELECT row_number() OVER (ORDER BY order_id, product_id) AS sale_id, order_id, product_id, customer_id, date_id,
       quantity, amount, CAST(date_id // 10000 AS INTEGER) AS year
FROM resent_sales
WHERE NOT EXISTS (
  SELECT 1 FROM resent_sales
  WHERE customer_id IS NULL OR date_id IS NULL OR quantity IS NULL OR amount IS NULL
     OR product_id NOT IN (SELECT product_id FROM dim_product)
     OR customer_id NOT IN (SELECT customer_id FROM dim_customer) OR date_id NOT IN (SELECT date_id FROM dim_date))
