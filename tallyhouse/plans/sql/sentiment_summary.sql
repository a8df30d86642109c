SELECT sentiment, CAST(count(*) AS BIGINT) AS reviews,
       CAST(round(CAST(sum(rating) AS DECIMAL(38,10)) / nullif(count(rating), 0), 2) AS DECIMAL(10,2)) AS avg_rating,
       CAST(round(CAST(100 * count(*) AS DECIMAL(38,10)) / (SELECT count(*) FROM fact_reviews), 1) AS DECIMAL(5,1)) AS pct
FROM fact_reviews GROUP BY sentiment ORDER BY reviews DESC, sentiment ASC NULLS FIRST
