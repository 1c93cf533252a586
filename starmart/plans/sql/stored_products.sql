-- The stored products with the natural keys that their ids lead to.
SELECT * FROM mart_product
LEFT JOIN mart_brand USING (brand_id)
LEFT JOIN mart_country USING (country_id)
LEFT JOIN mart_category USING (category_id)
LEFT JOIN mart_time USING (time_id)
