SELECT r.external_id, r.product_id, r.customer_id, r.date_id, r.rating, b.day AS last_purchase_id,
       b.day IS NOT NULL AS verified
FROM fact_reviews r
LEFT JOIN (SELECT r.review_id, max(s.date_id) AS day
           FROM fact_reviews r JOIN fact_sales s USING (product_id, customer_id)
           WHERE s.date_id <= r.date_id GROUP BY r.review_id) b ON b.review_id = r.review_id
