SELECT p.product_id, p.name, p.category, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(r.reviews, 0) AS reviews,
       CAST(r.avg_rating AS DECIMAL(10,2)) AS avg_rating, CAST(r.negative_pct AS DECIMAL(5,1)) AS negative_pct
FROM dim_product p
LEFT JOIN (SELECT product_id, sum(quantity) AS units, sum(amount) AS revenue FROM fact_sales GROUP BY ALL) s
  ON s.product_id = p.product_id
LEFT JOIN (SELECT product_id, count(*) AS reviews, round(avg(rating) + 1e-9, 2) AS avg_rating,
                  round(100.0 * count(*) FILTER (WHERE sentiment = 'negativo') / nullif(count(sentiment), 0) + 1e-9, 1) AS negative_pct
           FROM fact_reviews GROUP BY ALL) r ON r.product_id = p.product_id
