SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM fact_sales
