SELECT * FROM csv_products
