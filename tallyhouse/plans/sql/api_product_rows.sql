SELECT * FROM api_products
