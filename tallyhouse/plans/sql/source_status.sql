SELECT source, source_rank,
       CASE WHEN failed THEN 'failed' WHEN products + customers + orders + order_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       products, customers, orders, order_lines
FROM (
  SELECT 'csv' AS source, 1 AS source_rank, (SELECT n FROM csv_bad) > 0 AS failed,
         (SELECT count(*) FROM csv_products) AS products, (SELECT count(*) FROM csv_customers) AS customers,
         (SELECT count(*) FROM csv_orders) AS orders, (SELECT count(*) FROM csv_lines) AS order_lines
  UNION ALL
  SELECT 'db', 2, false, 0, 0, (SELECT count(*) FROM db_orders), (SELECT count(*) FROM db_lines)
  UNION ALL
  SELECT 'api', 3, false, (SELECT count(*) FROM api_products), (SELECT count(*) FROM api_customers), 0, 0
) s
