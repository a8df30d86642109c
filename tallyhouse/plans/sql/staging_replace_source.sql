SELECT * FROM stg_products
WHERE source <> 'csv' AND product_id NOT IN (SELECT product_id FROM csv_products)
UNION ALL
SELECT product_id, name, category, price, stock, 'csv' FROM csv_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
