-- Staged products.
SELECT product_id, product_category_name,
       CAST(product_weight_g AS DECIMAL(18, 2)) AS product_weight_g,
       CAST(product_length_cm AS DECIMAL(18, 2)) AS product_length_cm,
       CAST(product_height_cm AS DECIMAL(18, 2)) AS product_height_cm,
       CAST(product_width_cm AS DECIMAL(18, 2)) AS product_width_cm
FROM products
