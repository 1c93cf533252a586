SELECT product_code, product_name, sugars_100g
FROM mart_product
WHERE sugars_100g IS NOT NULL
ORDER BY isnan(sugars_100g) DESC, sugars_100g DESC, product_code
LIMIT 10
