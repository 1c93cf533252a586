SELECT category_code, nutrient, count(*) AS value_count, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, quantile_cont(amount, 0.5) AS median_value, quantile_cont(amount, 0.9) AS p90_value
FROM (UNPIVOT mart_product ON COLUMNS('_100g') INTO NAME nutrient VALUE amount) JOIN mart_category USING (category_id)
WHERE amount BETWEEN 0 AND CASE nutrient WHEN 'energy_100g' THEN 4000 WHEN 'salt_100g' THEN 25 ELSE 100 END
GROUP BY ALL
