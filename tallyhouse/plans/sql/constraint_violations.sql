SELECT 'dim_product.name_not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM dim_product
UNION ALL SELECT 'fact_sales.not_null', count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR date_id IS NULL OR quantity IS NULL OR amount IS NULL) FROM sales_candidates
UNION ALL SELECT 'dim_product.key_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer.key_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_date.key_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_date GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_date.date_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_date GROUP BY date HAVING count(*) > 1)
UNION ALL SELECT 'fact_reviews.not_null', count(*) FILTER (WHERE product_id IS NULL OR date_id IS NULL OR channel_id IS NULL) FROM review_mapped
UNION ALL SELECT 'fact_reviews.rating_range', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) FROM review_mapped
UNION ALL SELECT 'fact_reviews.sentiment_domain', count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positivo', 'neutro', 'negativo')) FROM review_mapped
UNION ALL SELECT 'dim_channel.name_unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_channel GROUP BY name HAVING count(*) > 1)
