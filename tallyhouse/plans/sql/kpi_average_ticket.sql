SELECT CAST(round(CAST(sum(amount) AS DECIMAL(38,10)) / count(DISTINCT order_id), 2) AS DECIMAL(28,2)) AS average_ticket FROM fact_sales
