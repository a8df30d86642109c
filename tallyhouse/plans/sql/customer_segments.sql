, customers AS (
  SELECT customer_id, max(date_id) AS last_date_id, count(DISTINCT order_id) AS orders,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM fact_sales GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_date_id) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM customers
