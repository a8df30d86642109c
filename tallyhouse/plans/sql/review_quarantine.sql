SELECT external_id, product_id, customer_id, review_date, channel, rating, comment, received_at,
       list_filter([
         CASE WHEN rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
         CASE WHEN channel_id IS NULL THEN 'unknown_channel' END,
         CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product' END,
         CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer' END,
         CASE WHEN date_id NOT IN (SELECT date_id FROM dim_date) THEN 'date_outside_calendar' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM review_mapped WHERE NOT passes
