WITH incoming AS (
    SELECT product_code AS code, product_name, brand_id AS brand_sk, category_id AS primary_category_sk,
           country_id AS country_sk
    FROM ${gold_product}
)
SELECT * FROM ${merged_versions}
