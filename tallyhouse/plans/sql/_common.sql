-- Shared building blocks (DuckDB): typed readers, staging, dimensions, facts.
-- Integer text: optional sign and digits, outer white space allowed.
-- Decimal text: optional sign, digits with an optional fraction.
WITH
csv_bad AS (
  SELECT count(*) AS n FROM (
    SELECT 1 FROM product_csv
    WHERE product_id IS NULL OR NOT regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
       OR price IS NULL OR NOT regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
       OR stock IS NULL OR NOT regexp_full_match(stock, '\s*[+-]?[0-9]+\s*')
    UNION ALL
    SELECT 1 FROM customer_csv
    WHERE customer_id IS NULL OR NOT regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
    UNION ALL
    SELECT 1 FROM order_csv
    WHERE order_id IS NULL OR NOT regexp_full_match(order_id, '\s*[+-]?[0-9]+\s*')
       OR customer_id IS NULL OR NOT regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
    UNION ALL
    SELECT 1 FROM order_line_csv
    WHERE order_id IS NULL OR NOT regexp_full_match(order_id, '\s*[+-]?[0-9]+\s*')
       OR product_id IS NULL OR NOT regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
       OR quantity IS NULL OR NOT regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
       OR total_price IS NULL OR NOT regexp_full_match(total_price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
  ) t
),
csv_products AS (
  SELECT CAST(trim(product_id, E' \t\r\n') AS BIGINT) AS product_id,
         coalesce(product_name, '') AS name, coalesce(category, '') AS category,
         CAST(trim(price, E' \t\r\n') AS DECIMAL(18,2)) AS price,
         CAST(trim(stock, E' \t\r\n') AS BIGINT) AS stock, file_name, line_no
  FROM product_csv WHERE (SELECT n FROM csv_bad) = 0
),
csv_customers AS (
  SELECT CAST(trim(customer_id, E' \t\r\n') AS BIGINT) AS customer_id,
         regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''),
                        '^\s+|\s+$', '', 'g') AS full_name,
         coalesce(email, '') AS email, coalesce(phone, '') AS phone,
         coalesce(city, '') AS city, coalesce(country, '') AS country, file_name, line_no
  FROM customer_csv WHERE (SELECT n FROM csv_bad) = 0
),
csv_orders AS (
  SELECT CAST(trim(order_id, E' \t\r\n') AS BIGINT) AS order_id,
         CAST(trim(customer_id, E' \t\r\n') AS BIGINT) AS customer_id,
         order_date, coalesce(status, '') AS status, file_name, line_no
  FROM order_csv WHERE (SELECT n FROM csv_bad) = 0
),
csv_lines AS (
  SELECT CAST(trim(order_id, E' \t\r\n') AS BIGINT) AS order_id,
         CAST(trim(product_id, E' \t\r\n') AS BIGINT) AS product_id,
         CAST(trim(quantity, E' \t\r\n') AS BIGINT) AS quantity,
         CAST(trim(total_price, E' \t\r\n') AS DECIMAL(18,2)) AS amount, file_name, line_no
  FROM order_line_csv WHERE (SELECT n FROM csv_bad) = 0
),
db_orders AS (
  SELECT order_id, customer_id, order_date, status FROM source_orders
),
db_lines AS (
  SELECT order_id, product_id, quantity, CAST(total_price AS DECIMAL(18,2)) AS amount
  FROM source_order_lines
),
api_classified AS (
  SELECT response_id, endpoint, http_status, body,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
              ELSE 'ok' END AS outcome
  FROM api_responses
),
api_elements AS (
  SELECT response_id, endpoint, element_no,
         json_extract(body, '$[' || (element_no - 1) || ']') AS e
  FROM (SELECT response_id, endpoint, body,
               unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS element_no
        FROM api_classified WHERE outcome = 'ok')
),
api_objects AS (
  SELECT *, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS key_id
  FROM api_elements WHERE json_type(e) = 'OBJECT'
),
api_products AS (
  SELECT key_id AS product_id,
         CASE WHEN json_type(e, '$.nombre') IS NOT NULL THEN json_extract_string(e, '$.nombre')
              WHEN json_type(e, '$.ProductName') IS NOT NULL THEN json_extract_string(e, '$.ProductName')
              ELSE '' END AS name,
         CASE WHEN json_type(e, '$.categoria') IS NOT NULL THEN json_extract_string(e, '$.categoria')
              ELSE json_extract_string(e, '$.Category') END AS category,
         CASE WHEN json_type(e, '$.precio') IS NOT NULL THEN TRY_CAST(json_extract_string(e, '$.precio') AS DECIMAL(18,2))
              ELSE TRY_CAST(json_extract_string(e, '$.Price') AS DECIMAL(18,2)) END AS price,
         CASE WHEN json_type(e, '$.stock') IS NOT NULL THEN TRY_CAST(json_extract_string(e, '$.stock') AS BIGINT)
              ELSE TRY_CAST(json_extract_string(e, '$.Stock') AS BIGINT) END AS stock,
         response_id, CAST(element_no AS INTEGER) AS element_no
  FROM api_objects WHERE endpoint = '/productos' AND key_id IS NOT NULL
),
api_customers AS (
  SELECT key_id AS customer_id,
         CASE WHEN json_type(e, '$.nombre_completo') IS NOT NULL THEN json_extract_string(e, '$.nombre_completo')
              ELSE coalesce(json_extract_string(e, '$.FirstName'), '') || ' '
                   || coalesce(json_extract_string(e, '$.LastName'), '') END AS full_name,
         CASE WHEN json_type(e, '$.email') IS NOT NULL THEN json_extract_string(e, '$.email')
              ELSE json_extract_string(e, '$.Email') END AS email,
         CASE WHEN json_type(e, '$.telefono') IS NOT NULL THEN json_extract_string(e, '$.telefono')
              ELSE json_extract_string(e, '$.Phone') END AS phone,
         CASE WHEN json_type(e, '$.ciudad') IS NOT NULL THEN json_extract_string(e, '$.ciudad')
              ELSE json_extract_string(e, '$.City') END AS city,
         CASE WHEN json_type(e, '$.pais') IS NOT NULL THEN json_extract_string(e, '$.pais')
              ELSE json_extract_string(e, '$.Country') END AS country,
         response_id, CAST(element_no AS INTEGER) AS element_no
  FROM api_objects WHERE endpoint = '/clientes' AND key_id IS NOT NULL
),
stg_products AS (
  SELECT product_id, name, category, price, stock, source FROM (
    SELECT product_id, name, category, price, stock, 'csv' AS source, 1 AS rnk,
           file_name AS p1, line_no AS p2, 0 AS p3 FROM csv_products
    UNION ALL
    SELECT product_id, name, category, price, stock, 'api', 3, '', response_id, element_no
    FROM api_products)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY rnk DESC, p1 DESC, p2 DESC, p3 DESC) = 1
),
stg_customers AS (
  SELECT customer_id, full_name, email, phone, city, country, source FROM (
    SELECT customer_id, full_name, email, phone, city, country, 'csv' AS source, 1 AS rnk,
           file_name AS p1, line_no AS p2, 0 AS p3 FROM csv_customers
    UNION ALL
    SELECT customer_id, full_name, email, phone, city, country, 'api', 3, '', response_id, element_no
    FROM api_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rnk DESC, p1 DESC, p2 DESC, p3 DESC) = 1
),
stg_orders AS (
  SELECT order_id, customer_id, order_date, status, source FROM (
    SELECT order_id, customer_id, order_date, status, 'csv' AS source, 1 AS rnk,
           file_name AS p1, line_no AS p2 FROM csv_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, status, 'db', 2, '', 0 FROM db_orders)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rnk DESC, p1 DESC, p2 DESC) = 1
),
stg_order_lines AS (
  SELECT order_id, product_id, quantity, amount, source FROM (
    SELECT order_id, product_id, quantity, amount, 'csv' AS source, 1 AS rnk,
           file_name AS p1, line_no AS p2 FROM csv_lines
    UNION ALL
    SELECT order_id, product_id, quantity, amount, 'db', 2, '', 0 FROM db_lines)
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY rnk DESC, p1 DESC, p2 DESC) = 1
),
dim_product AS (
  SELECT product_id, name, category, price, stock, created_at, updated_at FROM product_dim_prior
  WHERE product_id NOT IN (SELECT product_id FROM stg_products)
  UNION ALL
  SELECT product_id, name, category, price, stock,
         TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-01 00:00:00' FROM stg_products
),
dim_customer AS (
  SELECT customer_id, full_name, email, phone, city, country, created_at, updated_at
  FROM customer_dim_prior WHERE customer_id NOT IN (SELECT customer_id FROM stg_customers)
  UNION ALL
  SELECT customer_id, full_name, email, phone, city, country,
         TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-01 00:00:00' FROM stg_customers
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(weekofyear(d) AS INTEGER) AS iso_week,
         CAST(isodow(d) AS INTEGER) AS weekday,
         (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
           'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'])[month(d)] AS month_name,
         (['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'])[isodow(d)] AS day_name
  FROM (SELECT CAST(r AS DATE) AS d
        FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(r))
),
dim_channel AS (
  SELECT * FROM (VALUES
    (1::BIGINT, 'Encuesta Web', 'Cuestionario que el cliente rellena en un formulario', TIMESTAMP '2026-07-01 00:00:00'),
    (2::BIGINT, 'Tienda Online', 'Reseñas publicadas junto a cada artículo', TIMESTAMP '2026-07-01 00:00:00'),
    (3::BIGINT, 'Redes Sociales', 'Publicaciones que nombran a la marca', TIMESTAMP '2026-07-01 00:00:00'),
    (4::BIGINT, 'App Móvil', 'Notas puestas con el teléfono', TIMESTAMP '2026-07-01 00:00:00')
  ) t(channel_id, name, description, created_at)
),
sales_candidates AS (
  SELECT l.order_id, l.product_id, o.customer_id,
         CASE WHEN regexp_full_match(replace(o.order_date, '-', ''), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(replace(o.order_date, '-', ''), E' \t\r\n') AS INTEGER) END AS date_id,
         l.quantity, l.amount
  FROM stg_order_lines l JOIN stg_orders o ON l.order_id = o.order_id
),
sales_gate AS (
  SELECT (SELECT count(*) FROM sales_candidates
          WHERE order_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR date_id IS NULL
             OR quantity IS NULL OR amount IS NULL)
       + (SELECT count(*) FROM sales_candidates WHERE product_id NOT IN (SELECT product_id FROM dim_product))
       + (SELECT count(*) FROM sales_candidates WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer))
       + (SELECT count(*) FROM sales_candidates WHERE date_id NOT IN (SELECT date_id FROM dim_date))
       + (SELECT count(*) FROM dim_product WHERE name IS NULL) AS violations
),
-- The published fact: empty when the gate finds any violation.
fact_sales AS (
  SELECT row_number() OVER (ORDER BY order_id, product_id) AS sale_id, order_id, product_id,
         customer_id, date_id, quantity, amount, CAST(date_id // 10000 AS INTEGER) AS year
  FROM sales_candidates WHERE (SELECT violations FROM sales_gate) = 0
),
review_mapped AS (
  SELECT f.*, CAST(strftime(f.review_date, '%Y%m%d') AS INTEGER) AS date_id, c.channel_id,
         CASE WHEN f.rating IS NULL THEN NULL WHEN f.rating >= 4 THEN 'positivo'
              WHEN f.rating = 3 THEN 'neutro' ELSE 'negativo' END AS sentiment,
         (f.rating IS NULL OR f.rating BETWEEN 1 AND 5)
         AND c.channel_id IS NOT NULL
         AND f.product_id IN (SELECT product_id FROM dim_product)
         AND (f.customer_id IS NULL OR f.customer_id IN (SELECT customer_id FROM dim_customer))
         AND CAST(strftime(f.review_date, '%Y%m%d') AS INTEGER) IN (SELECT date_id FROM dim_date)
           AS passes
  FROM review_feed f LEFT JOIN dim_channel c ON c.name = f.channel
),
fact_reviews AS (
  SELECT row_number() OVER (ORDER BY received_at, external_id, product_id NULLS FIRST,
                            customer_id NULLS FIRST, review_date NULLS FIRST, channel NULLS FIRST,
                            rating NULLS FIRST, comment NULLS FIRST) AS review_id, product_id,
         customer_id, date_id, channel_id, rating, sentiment, comment, external_id
  FROM review_mapped WHERE passes
)
