SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CAST(round(sum(amount) / 1000000, 2) AS DECIMAL(28,2)) AS revenue_millions,
       CAST(round(CAST(sum(amount) AS DECIMAL(38,10)) / count(DISTINCT order_id), 2) AS DECIMAL(28,2)) AS average_ticket
FROM fact_sales
