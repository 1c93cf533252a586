SELECT coalesce(s.code, m.product_code) AS product_code,
       CASE WHEN m.product_code IS NULL THEN 'added' WHEN s.code IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN s.brand_key IS DISTINCT FROM m.brand_key THEN 'brand_key' END,
           CASE WHEN s.category_code IS DISTINCT FROM m.category_code THEN 'category_code' END,
           CASE WHEN s.country_code IS DISTINCT FROM m.country_code THEN 'country_code' END,
           CASE WHEN s.ecoscore_grade IS DISTINCT FROM m.ecoscore_grade THEN 'ecoscore_grade' END,
           CASE WHEN s.energy_100g IS DISTINCT FROM m.energy_100g THEN 'energy_100g' END,
           CASE WHEN s.fat_100g IS DISTINCT FROM m.fat_100g THEN 'fat_100g' END,
           CASE WHEN s.fiber_100g IS DISTINCT FROM m.fiber_100g THEN 'fiber_100g' END,
           CASE WHEN s.nova_group IS DISTINCT FROM m.nova_group THEN 'nova_group' END,
           CASE WHEN s.nutriscore_grade IS DISTINCT FROM m.nutriscore_grade THEN 'nutriscore_grade' END,
           CASE WHEN s.product_name_clean IS DISTINCT FROM m.product_name THEN 'product_name' END,
           CASE WHEN s.proteins_100g IS DISTINCT FROM m.proteins_100g THEN 'proteins_100g' END,
           CASE WHEN s.salt_100g IS DISTINCT FROM m.salt_100g THEN 'salt_100g' END,
           CASE WHEN s.saturated_fat_100g IS DISTINCT FROM m.saturated_fat_100g THEN 'saturated_fat_100g' END,
           CASE WHEN s.sodium_100g IS DISTINCT FROM m.sodium_100g THEN 'sodium_100g' END,
           CASE WHEN s.sugars_100g IS DISTINCT FROM m.sugars_100g THEN 'sugars_100g' END)
       END AS changed_columns
FROM ${silver} s FULL JOIN ${stored_products} m ON m.product_code = s.code
WHERE changed_columns IS DISTINCT FROM ''
