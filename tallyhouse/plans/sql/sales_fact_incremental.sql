, first_sales AS (
  SELECT row_number() OVER (ORDER BY order_id, product_id) AS id, order_id, product_id
  FROM (SELECT DISTINCT order_id, product_id FROM csv_lines WHERE order_id IN (SELECT order_id FROM csv_orders))
)
SELECT coalesce(s.id, (SELECT coalesce(max(id), 0) FROM first_sales)
                      + row_number() OVER (PARTITION BY s.id IS NULL ORDER BY f.order_id, f.product_id)) AS sale_id,
       f.order_id, f.product_id, f.customer_id, f.date_id, f.quantity, f.amount, f.year
FROM fact_sales f LEFT JOIN first_sales s ON s.order_id = f.order_id AND s.product_id = f.product_id
