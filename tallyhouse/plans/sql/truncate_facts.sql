SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed FROM fact_sales
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
