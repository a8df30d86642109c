SELECT product_id, CASE WHEN name IS NULL THEN '' WHEN length(name) > 36 THEN substr(name, 1, 34) || '…' ELSE name END AS name, CASE WHEN category IS NULL THEN '' WHEN length(category) > 36 THEN substr(category, 1, 34) || '…' ELSE category END AS category, price, stock FROM dim_product ORDER BY product_id LIMIT 12
