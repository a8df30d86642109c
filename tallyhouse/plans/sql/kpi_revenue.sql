SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM fact_sales
