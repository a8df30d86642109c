SELECT 'fact_sales.product_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT product_id) AS BIGINT) AS missing_keys FROM sales_candidates WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT 'fact_sales.customer_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT customer_id) AS BIGINT) AS missing_keys FROM sales_candidates WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT 'fact_sales.date_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT date_id) AS BIGINT) AS missing_keys FROM sales_candidates WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL SELECT 'fact_reviews.product_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT product_id) AS BIGINT) AS missing_keys FROM review_mapped WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT 'fact_reviews.customer_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT customer_id) AS BIGINT) AS missing_keys FROM review_mapped WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT 'fact_reviews.date_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT date_id) AS BIGINT) AS missing_keys FROM review_mapped WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL SELECT 'fact_reviews.channel_id' AS check_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT channel_id) AS BIGINT) AS missing_keys FROM review_mapped WHERE channel_id IS NULL OR channel_id NOT IN (SELECT channel_id FROM dim_channel)
