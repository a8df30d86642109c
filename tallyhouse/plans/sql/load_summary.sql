SELECT 'fact_sales' AS metric, CAST(count(*) AS BIGINT) AS value FROM fact_sales
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'extracted_csv', (SELECT count(*) FROM csv_products) + (SELECT count(*) FROM csv_customers) + (SELECT count(*) FROM csv_orders) + (SELECT count(*) FROM csv_lines)
UNION ALL SELECT 'extracted_db', (SELECT count(*) FROM db_orders) + (SELECT count(*) FROM db_lines)
UNION ALL SELECT 'extracted_api', (SELECT count(*) FROM api_products) + (SELECT count(*) FROM api_customers)
