SELECT review_id, product_id, customer_id, date_id, channel_id, rating, CASE WHEN sentiment IS NULL THEN '' WHEN length(sentiment) > 36 THEN substr(sentiment, 1, 34) || '…' ELSE sentiment END AS sentiment, CASE WHEN external_id IS NULL THEN '' WHEN length(external_id) > 36 THEN substr(external_id, 1, 34) || '…' ELSE external_id END AS external_id FROM fact_reviews ORDER BY review_id LIMIT 14
