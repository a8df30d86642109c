SELECT table_name, file_name, line_no, column_name, raw_value FROM (
  SELECT 'product_csv' AS table_name, file_name, line_no, c.column_name, c.raw_value, c.kind
  FROM product_csv, LATERAL (VALUES ('product_id', product_id, 'i'), ('price', price, 'd'), ('stock', stock, 'i')) c(column_name, raw_value, kind)
  UNION ALL
  SELECT 'customer_csv', file_name, line_no, 'customer_id', customer_id, 'i' FROM customer_csv
  UNION ALL
  SELECT 'order_csv', file_name, line_no, c.column_name, c.raw_value, 'i'
  FROM order_csv, LATERAL (VALUES ('order_id', order_id), ('customer_id', customer_id)) c(column_name, raw_value)
  UNION ALL
  SELECT 'order_line_csv', file_name, line_no, c.column_name, c.raw_value, c.kind
  FROM order_line_csv, LATERAL (VALUES ('order_id', order_id, 'i'), ('product_id', product_id, 'i'), ('quantity', quantity, 'i'), ('total_price', total_price, 'd')) c(column_name, raw_value, kind)
) t(table_name, file_name, line_no, column_name, raw_value, kind)
WHERE ( raw_value IS NULL
   OR (kind = 'i' AND NOT regexp_full_match(raw_value, '\s*[+-]?[0-9]+\s*'))
   OR (kind = 'd' AND NOT regexp_full_match(raw_value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')))
