SELECT CAST(round(sum(amount) / 1000000, 2) AS DECIMAL(28,2)) AS revenue_millions FROM fact_sales
