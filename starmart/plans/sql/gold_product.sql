SELECT code AS product_code, product_name_clean AS product_name,
       (SELECT min(brand_id) FROM mart_brand WHERE brand_key = s.brand_key) AS brand_id,
       (SELECT min(country_id) FROM mart_country WHERE country_code = s.country_code) AS country_id,
       (SELECT min(category_id) FROM mart_category WHERE category_code = s.category_code) AS category_id,
       (SELECT min(time_id) FROM mart_time WHERE date_value = s.date_value) AS time_id,
       nutriscore_grade, ecoscore_grade, nova_group,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
       completeness_score, quality_issues_json
FROM ${silver} s
