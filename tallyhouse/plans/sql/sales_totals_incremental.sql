SELECT total_by, member, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(28,2) AS revenue
FROM (
  SELECT f.*, substr(f.date_id::VARCHAR, 1, 4) || '-' || substr(f.date_id::VARCHAR, 5, 2) AS month, c.country, p.category, p.name
  FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
) s, LATERAL (VALUES ('month', s.month), ('country', s.country), ('category', s.category), ('product_name', s.name)) AS t(total_by, member)
GROUP BY total_by, member
