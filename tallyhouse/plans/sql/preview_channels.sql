SELECT channel_id, name,
       CASE WHEN description IS NULL THEN '' WHEN length(description) > 36 THEN substr(description, 1, 34) || '…' ELSE description END AS description
FROM dim_channel ORDER BY channel_id LIMIT 14
