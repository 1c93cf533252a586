SELECT fact_id, year(date_value)::INT AS snapshot_year,
       ((product_name IS NOT NULL)::INT + (brand_sk IS NOT NULL)::INT + (primary_category_sk IS NOT NULL)::INT
           + (country_sk IS NOT NULL)::INT + (coalesce(energy_100g, sugars_100g, salt_100g) IS NOT NULL)::INT
       ) / 5 AS completeness_score,
       '{"anomaly":' || coalesce(
           sugars_100g NOT BETWEEN 0 AND 100 OR salt_100g NOT BETWEEN 0 AND 25
               OR (sodium_100g > 0 AND salt_100g / (sodium_100g * 2.5) NOT BETWEEN 0.8 AND 1.2),
           false) || '}' AS quality_issues_json
FROM nutrition_snapshots
LEFT JOIN product_versions USING (product_sk)
LEFT JOIN mart_time ON time_id = time_sk
