SELECT row_number() OVER (ORDER BY l.order_id, l.product_id, l.file_name, l.line_no) AS sale_id,
       l.order_id, l.product_id, o.customer_id,
       TRY_CAST(replace(o.order_date, '-', '') AS INTEGER) AS date_id, l.quantity, l.amount,
       CAST(TRY_CAST(replace(o.order_date, '-', '') AS INTEGER) // 10000 AS INTEGER) AS year
FROM csv_lines l JOIN (
  SELECT * FROM csv_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
) o ON l.order_id = o.order_id
