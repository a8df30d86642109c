SELECT c.response_id, c.endpoint, c.outcome,
       CAST(coalesce(s.elements, 0) AS BIGINT) AS elements,
       CAST(coalesce(s.non_objects, 0) AS BIGINT) AS non_objects,
       CAST(coalesce(s.keyless, 0) AS BIGINT) AS keyless,
       CAST(coalesce(s.accepted, 0) AS BIGINT) AS accepted
FROM api_classified c LEFT JOIN (
  SELECT response_id, count(*) AS elements,
         count(*) FILTER (WHERE coalesce(json_type(e), '') <> 'OBJECT') AS non_objects,
         count(*) FILTER (WHERE json_type(e) = 'OBJECT'
                          AND TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NULL) AS keyless,
         count(*) FILTER (WHERE json_type(e) = 'OBJECT'
                          AND TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL) AS accepted
  FROM api_elements GROUP BY response_id) s ON s.response_id = c.response_id
