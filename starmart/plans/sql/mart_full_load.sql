-- Without product_id, which is any distinct number.
WITH records AS ${file_records}, products AS (
    SELECT * FROM ${cleaned_records}
    WHERE is_usable
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)
SELECT product_code, product_name, brand_key, country_code, category_code, date_value,
       nutriscore_grade, ecoscore_grade, nova_group,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
       completeness_score, quality_issues_json
FROM ${loaded_products}
