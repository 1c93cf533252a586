SELECT grouping(country_code, category_code, nutriscore_grade)::INT AS total_level,
       country_code, category_code, nutriscore_grade,
       count(*) AS products, count(DISTINCT brand_id) AS brands,
       avg(sugars_100g) FILTER (sugars_100g BETWEEN 0 AND 100) AS avg_sugars,
       avg(salt_100g) FILTER (salt_100g BETWEEN 0 AND 25) AS avg_salt
FROM mart_product LEFT JOIN mart_country USING (country_id) LEFT JOIN mart_category USING (category_id)
GROUP BY CUBE (country_code, category_code, nutriscore_grade)
HAVING count(*) > 0
