SELECT CAST(sum(quantity) AS BIGINT) AS units FROM fact_sales
