SELECT order_id, order_date, date_key,
       CASE WHEN date_key IS NULL THEN 'not_integer' ELSE 'not_in_calendar' END AS reason, source
FROM (SELECT *, CASE WHEN regexp_full_match(replace(order_date, '-', ''), '\s*[+-]?[0-9]+\s*')
                     THEN TRY_CAST(trim(replace(order_date, '-', ''), E' \t\r\n') AS BIGINT) END AS date_key
      FROM stg_orders) o
WHERE date_key IS NULL OR date_key NOT IN (SELECT date_id FROM dim_date)
