SELECT p.name, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.name ORDER BY units DESC, p.name ASC NULLS FIRST LIMIT 15
