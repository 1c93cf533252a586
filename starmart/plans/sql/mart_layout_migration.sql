WITH accepted AS (
    SELECT * FROM mart_product
    WHERE (length(product_code) > 64 OR length(product_name) > 500
        OR greatest(length(nutriscore_grade), length(ecoscore_grade), length(nova_group)) > 10) IS NOT TRUE
), brands AS (
    SELECT brand_id, min(brand_id) OVER (PARTITION BY brand_name) AS brand_sk
    FROM mart_brand WHERE brand_name IS NOT NULL
)
SELECT product_id AS product_sk, product_code AS code,
       if(date_value IS NULL, 'version_only', 'version_and_fact') AS outcome,
       product_name, brand_sk, mart_category.category_id AS primary_category_sk, mart_country.country_id AS country_sk,
       date_value AS effective_from, product_id = max(product_id) OVER (PARTITION BY product_code) AS is_current,
       CASE WHEN date_value IS NOT NULL THEN
           ((product_name IS NOT NULL)::INT + (brand_sk IS NOT NULL)::INT + (primary_category_sk IS NOT NULL)::INT
               + (country_sk IS NOT NULL)::INT + (coalesce(energy_100g, sugars_100g, salt_100g) IS NOT NULL)::INT) / 5
       END AS completeness_score,
       CASE WHEN date_value IS NOT NULL THEN '{"anomaly":' || coalesce(
           sugars_100g NOT BETWEEN 0 AND 100 OR salt_100g NOT BETWEEN 0 AND 25
               OR (sodium_100g > 0 AND salt_100g / (sodium_100g * 2.5) NOT BETWEEN 0.8 AND 1.2),
           false) || '}'
       END AS quality_issues_json
FROM accepted
LEFT JOIN brands USING (brand_id)
LEFT JOIN mart_category USING (category_id)
LEFT JOIN mart_country USING (country_id)
LEFT JOIN mart_time USING (time_id)
UNION ALL BY NAME
SELECT product_id AS product_sk, product_code AS code, 'rejected' AS outcome
FROM mart_product ANTI JOIN accepted USING (product_id)
