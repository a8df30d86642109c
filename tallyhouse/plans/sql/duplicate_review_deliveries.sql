SELECT external_id, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS versions,
       min(f) AS first_received, max(l) AS last_received
FROM (SELECT external_id, product_id, customer_id, review_date, channel, rating, comment,
             count(*) AS n, min(received_at) AS f, max(received_at) AS l
      FROM review_feed GROUP BY ALL) v
GROUP BY external_id HAVING sum(n) > 1
