SELECT f.product_id, p.name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(round(sum(f.amount), 2) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.name ORDER BY revenue DESC, f.product_id ASC LIMIT 12
