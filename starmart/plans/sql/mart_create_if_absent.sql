SELECT 'dim_brand' AS table_name, false AS created, count(*) AS row_count FROM mart_brand
UNION ALL SELECT 'dim_country', false, count(*) FROM mart_country
UNION ALL SELECT 'dim_category', false, count(*) FROM mart_category
UNION ALL SELECT 'dim_time', false, count(*) FROM mart_time
UNION ALL SELECT 'dim_product', false, count(*) FROM product_versions
UNION ALL SELECT 'fact_nutrition_snapshot', true, 0
