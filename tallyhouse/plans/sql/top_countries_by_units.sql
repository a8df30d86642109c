SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country ORDER BY units DESC, c.country ASC NULLS FIRST LIMIT 10
