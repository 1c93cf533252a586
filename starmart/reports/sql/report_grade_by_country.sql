SELECT country_code, nutriscore_grade, count(*) AS total
FROM mart_product JOIN mart_country USING (country_id)
GROUP BY ALL
ORDER BY country_code, total DESC, nutriscore_grade NULLS FIRST
