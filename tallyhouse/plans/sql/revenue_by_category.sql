SELECT p.category, CAST(sum(f.amount) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY revenue DESC, p.category ASC NULLS FIRST
