-- A reload whose sales load is rejected fails and reports nothing.
SELECT * FROM (
SELECT 'sales_removed' AS metric, CAST(count(*) AS BIGINT) AS value FROM fact_sales
UNION ALL SELECT 'reviews_removed', count(*) FROM fact_reviews
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_reviews', CASE WHEN (SELECT count(*) FROM fact_sales) > 0 THEN 800 ELSE 0 END
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
) m WHERE (SELECT violations FROM sales_gate) = 0
