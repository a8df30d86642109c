SELECT customer_id, CASE WHEN full_name IS NULL THEN '' WHEN length(full_name) > 36 THEN substr(full_name, 1, 34) || '…' ELSE full_name END AS full_name, CASE WHEN email IS NULL THEN '' WHEN length(email) > 36 THEN substr(email, 1, 34) || '…' ELSE email END AS email, CASE WHEN city IS NULL THEN '' WHEN length(city) > 36 THEN substr(city, 1, 34) || '…' ELSE city END AS city, CASE WHEN country IS NULL THEN '' WHEN length(country) > 36 THEN substr(country, 1, 34) || '…' ELSE country END AS country FROM dim_customer ORDER BY customer_id LIMIT 12
