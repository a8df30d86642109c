SELECT r.review_id, p.name AS product_name, d.date, ch.name AS channel, r.rating,
       r.sentiment, r.comment
FROM fact_reviews r JOIN dim_product p ON r.product_id = p.product_id
JOIN dim_date d ON r.date_id = d.date_id JOIN dim_channel ch ON r.channel_id = ch.channel_id
ORDER BY r.review_id LIMIT 12
