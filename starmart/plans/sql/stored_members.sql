SELECT 'brand' AS dimension, brand_key AS natural_key, brand_id AS member_id FROM mart_brand
UNION ALL SELECT 'country', country_code, country_id FROM mart_country
UNION ALL SELECT 'category', category_code, category_id FROM mart_category
UNION ALL SELECT 'time', date_value::VARCHAR, time_id FROM mart_time
