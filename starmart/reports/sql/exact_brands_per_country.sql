SELECT country_code, year(date_value)::INT AS change_year, count(*) AS products, count(DISTINCT brand_id) AS brands
FROM mart_product JOIN mart_country USING (country_id) JOIN mart_time USING (time_id)
GROUP BY GROUPING SETS ((country_code, change_year), (country_code))
