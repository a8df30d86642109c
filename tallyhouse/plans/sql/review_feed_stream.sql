SELECT product_id, customer_id, date_id, channel_id, rating, sentiment, comment, external_id FROM fact_reviews
