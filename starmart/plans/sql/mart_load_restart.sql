WITH products AS ${silver}
SELECT product_code, brand_key, country_code, category_code, date_value, true AS ids_kept
FROM ${loaded_products}
